"""Rows of a feed that come late, measured against the rows before them.

The feed's event-time progress at a row is a high quantile of the event times
of the last rows before it, or the highest such quantile so far. It depends on
the order of the rows only, not on how the feed is cut into files and batches.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECTION_ROWS = 100_000


def _progress_in_section(quantile: float, recent_rows: int, section_rows: int):
    """Progress before each row, as far as the section and the rows just before it show."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        section = key[0].as_py()
        rows = rows.sort_by("at")
        recent, ordered, peak, out = deque(), [], None, []
        for at, seconds in zip(rows["at"].to_pylist(), rows["seconds"].to_pylist()):
            while recent and recent[0][0] < at - recent_rows:
                del ordered[bisect_left(ordered, recent.popleft()[1])]
            if at // section_rows == section:
                now = ordered[int(quantile * (len(ordered) - 1))] if ordered else None
                reached = now if peak is None else max(now, peak) if ordered else peak
                if len(ordered) > 1:
                    peak = reached
                out.append((section, at, seconds, reached, peak))
            recent.append((at, seconds))
            insort(ordered, seconds)
        columns = zip(*out) if out else ((),) * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["section", "at", "seconds", "reached", "peak"])

    return run


def section_progress(times: DataFrame, quantile: float, recent_rows: int) -> DataFrame:
    """section, at, seconds, reached and peak: progress before each row, as far as its section of the feed shows.

    times holds at, the place in the feed, and seconds, the event time. Places
    below 0 are rows judged earlier: they count as rows before the others and are
    not returned. A single row before another is its progress (reached), but is
    not remembered (peak), so that one wrong clock at the start of a feed does not
    make all later rows late.
    """
    size = max(SECTION_ROWS, recent_rows)
    own = F.floor(F.col("at") / size)
    following = F.when(F.col("at") - own * size >= size - recent_rows, own + 1)
    sections = F.array_compact(F.array(F.when(F.col("at") >= 0, own), following))
    return (
        times.withColumn("section", F.explode(sections))
        .groupBy("section")
        .applyInArrow(_progress_in_section(quantile, recent_rows, size), "section long, at long, seconds long, reached long, peak long")
    )


def late_places(rows: DataFrame, before: int | None, delay: int) -> DataFrame:
    """at of the rows of section_progress more than delay seconds behind the progress before them.

    before is the progress reached before the first section.
    """
    earlier = Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("section").agg(F.max("peak").alias("peak")).select("section", F.max("peak").over(earlier).alias("carried"))
    progress = F.greatest("reached", "carried", F.lit(before).cast("long"))
    return rows.join(F.broadcast(carried), "section").filter(F.col("seconds") < progress - delay).select("at")
