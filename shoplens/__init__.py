"""shoplens: shop analytics on Spark.

Daily active devices from app logs, order amounts from a database change
feed, and ranked keyword search with age and gender shares over a daily
sale-detail table.  Every job is a DataFrame plan; batch and streaming
share the same column expressions.
"""

__version__ = "0.1.0"
