"""Named jobs: each reads the raw tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base, **parameters)``; the parameters default to
the dashboard's demo settings so a job can run with no arguments.  Where a
job's result can be stated in SQL, the SQL sits beside it as a constant and
the tests compare the two.
"""

DEMO_DAY = "2025-06-10"
DEMO_KEYWORD = "手机"


def render(sql: str, **params: object) -> str:
    """Fill the ``__NAME__`` placeholders of a SQL text with parameter values, as given."""
    for name, value in params.items():
        sql = sql.replace(f"__{name.upper()}__", str(value))
    return sql
