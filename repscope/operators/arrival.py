"""Running maxima over arrival order, without a global window.

``strict_prefix_max`` gives each row the largest value among rows that arrived
strictly earlier.  A single window ordered by arrival time would put the whole
table in one task; here the work is split in three levels:

1. per arrival hour and per arrival second, the maximum (partially aggregated);
2. a running maximum over the hours (one small row per hour), then over the
   seconds inside each hour (at most 3,600 rows per window partition);
3. inside each second, a window ordered by the exact arrival time adds the
   earlier rows of the same second.

Only the rows of one arrival second ever meet in one task, so even a burst
holding a large share of all rows is spread over its seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strict_prefix_max(df: DataFrame, time_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a strictly smaller
    ``time_col`` (null when there is none)."""
    us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_us", us).withColumn("_sec", F.floor(us / 1_000_000)).withColumn(
        "_hour", F.floor(us / 3_600_000_000)
    )
    per_sec = rows.groupBy("_hour", "_sec").agg(F.max(value_col).alias("_smax"))
    per_hour = per_sec.groupBy("_hour").agg(F.max("_smax").alias("_hmax"))
    before_hour = per_hour.select(
        "_hour", F.max("_hmax").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_bh")
    )
    in_hour = Window.partitionBy("_hour").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    before_sec = per_sec.join(before_hour, "_hour").select(
        "_sec", F.greatest(F.col("_bh"), F.max("_smax").over(in_hour)).alias("_bs")
    )
    in_sec = Window.partitionBy("_sec").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn("_inside", F.max(value_col).over(in_sec)).join(before_sec, "_sec")
    return out.withColumn(out_col, F.greatest(F.col("_inside"), F.col("_bs"))).drop(
        "_us", "_sec", "_hour", "_inside", "_bs"
    )


def window_end(ts: Column, seconds: int) -> Column:
    """End of the ``seconds``-long tumbling window (epoch-aligned) holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").end
