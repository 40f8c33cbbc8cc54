"""Batch jobs that write to storage: loading, archiving and publishing."""
