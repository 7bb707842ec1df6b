"""Structured Streaming jobs that read from file sources.

Each ``start_`` function returns the running query. By default it processes all available data and
stops; with a trigger interval in ``every``, such as "1 minute", it keeps running. Restarting from
the same checkpoint resumes the query. Spark may replay the last micro-batch on restart, which is
safe because all sinks here are idempotent.
"""
