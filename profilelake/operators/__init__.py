"""DataFrame-to-DataFrame operators: columns, quality checks, calibration, ranking, sketches."""
