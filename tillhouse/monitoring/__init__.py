"""Workflow health monitoring based on job logs and object store events."""
