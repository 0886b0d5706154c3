"""Command-line interface: ``recordflow JOB CONFIG.json``."""
