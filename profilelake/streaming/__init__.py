"""Structured Streaming ingestion of export lines and ZIP drops."""
