"""Batch jobs. Each ``run_*`` function writes to the given path and is safe to rerun after an interruption."""
