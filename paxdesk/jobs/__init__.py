"""Batch jobs that read from input paths, publish tables and reports, and can be rerun after an interruption."""
