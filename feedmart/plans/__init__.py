"""Batch jobs that modify stored data. Each is safe to rerun after an interruption."""
