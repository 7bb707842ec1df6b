"""Batch jobs that read stored data, apply the operators and write the results."""
