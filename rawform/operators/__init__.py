"""Generic table operators used by both pipelines."""
