"""Batch jobs that take inputs, configuration and output paths, and can be rerun after an interruption."""
