"""Structured Streaming jobs.

Each job is a transformation of a streaming DataFrame plus a writer with a
checkpoint, so it resumes after a stop without losing or repeating rows.  In
production the sources are Kafka topics (see ``topics``); the same jobs run
over a folder of Parquet files read some at a time.
"""
