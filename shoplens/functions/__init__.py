"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""
