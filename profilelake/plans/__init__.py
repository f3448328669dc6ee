"""Reports, stages and the jobs that run them over the given tables."""
