"""Feeding a stored table to a streaming job in stream order.

The table is cut into slices by its position column.  Each slice is
appended to a feed folder and the job is run with an available-now trigger,
so every slice is a separate run that restarts from the job's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter) -> list:
    """Run a query until it has processed everything available; return the progress report of every batch.

    A query remembers its latest reports only, so they are gathered while it runs.
    """
    query = writer.trigger(availableNow=True).start()
    reports, done = {}, False
    while not done:
        done = query.awaitTermination(1)
        reports |= {report["batchId"]: report for report in query.recentProgress}
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return list(reports.values())


def slice_bounds(source: DataFrame, position: str, slices: int) -> list[tuple[int | None, int | None]]:
    """(exclusive low, inclusive high) position bounds of ``slices`` equal ranges."""
    lo, hi = source.agg(F.min(position), F.max(position)).first()
    if lo is None:
        return [(None, None)]
    cuts = [lo - 1] + [lo - 1 + (hi - lo + 1) * k // slices for k in range(1, slices)] + [hi]
    return list(zip(cuts[:-1], cuts[1:]))


def replay(source: DataFrame, position: str, feed_dir: str, slices: int,
           run_once: Callable[[], None]) -> None:
    """Append the source to ``feed_dir`` slice by slice, running the job after each slice."""
    for lo, hi in slice_bounds(source, position, slices):
        part = source
        if lo is not None:
            part = part.where((F.col(position) > F.lit(lo)) & (F.col(position) <= F.lit(hi)))
        part.write.mode("append").parquet(feed_dir)
        run_once()
