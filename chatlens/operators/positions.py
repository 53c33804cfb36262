"""Row positions within a pair, computed without gathering the pair on one task.

Rows stay in their (pair, bucket) partitions; each bucket's row count is
summed over earlier buckets on a small per-bucket table and added to the
local row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.clean import BUCKET, PAIR, pair_bucket_window


def with_pair_position(rows: DataFrame) -> DataFrame:
    """Add ``_pos``: 1-based position of the row in its pair's (datetime, seq) order."""
    local = rows.withColumn("_local_pos", F.row_number().over(pair_bucket_window()))
    counts = local.groupBy(*PAIR, BUCKET).agg(F.count(F.lit(1)).alias("_b_rows"))
    wp = Window.partitionBy(*PAIR).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*PAIR, BUCKET, F.coalesce(F.sum("_b_rows").over(wp), F.lit(0)).alias("_b_before"))
    return (
        local.join(offsets, [*PAIR, BUCKET])
        .withColumn("_pos", (F.col("_b_before") + F.col("_local_pos")).cast("bigint"))
        .drop("_local_pos", "_b_before")
    )


def attach_pair_values(rows: DataFrame, per_pair: DataFrame) -> DataFrame:
    """Join per-pair values onto bucketed rows without reshuffling the rows.

    The per-pair table is first joined to the small (pair, bucket) key table,
    and the rows are joined on (pair, bucket), which they are already
    partitioned by; a hot pair stays spread over its buckets.
    """
    keys = rows.select(*PAIR, BUCKET).distinct()
    return rows.join(keys.join(per_pair, PAIR), [*PAIR, BUCKET])
