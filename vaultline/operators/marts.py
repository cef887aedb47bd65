"""Aggregate marts over the typed lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_traffic(ods_traffic: DataFrame) -> DataFrame:
    """Largest, smallest and mean bytes received per year and user.

    A NULL user_id forms its own group.  The aggregate is computed partially on
    each input partition before the shuffle, so a customer who sends a large
    share of all records costs one partial row per partition, not a hot task.
    """
    return ods_traffic.groupBy("year", "user_id").agg(
        F.max("bytes_received").alias("max_bytes_received"),
        F.min("bytes_received").alias("min_bytes_received"),
        F.avg("bytes_received").cast("double").alias("avg_bytes_received"),
    )
