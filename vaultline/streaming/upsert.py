"""Keyed upserts of micro-batches into partitioned Parquet tables.

Without a table format that supports MERGE, an upsert rewrites only the
partitions a micro-batch touches: the stored rows of those partitions are read,
combined with the batch by a resolve function, checkpointed (so the rewrite no
longer reads the files it replaces) and written back with dynamic partition
overwrite.  Replaying a micro-batch after a failure gives the same partitions,
so a restart from the streaming checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir
from vaultline.sources import storage


def upsert_partitions(
    updates: DataFrame,
    path: str,
    partition_col: str,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[int]:
    """Rewrite the partitions of `path` that `updates` touches with resolve(stored, updates).

    Returns the partition values rewritten.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return []
    ensure_checkpoint_dir(spark)
    stored = storage.read_table(spark, path, updates.schema).where(F.col(partition_col).isin(touched))
    combined = resolve(stored.select(*updates.columns), updates).checkpoint(eager=True)
    storage.overwrite_years(combined, path, touched, column=partition_col)
    return touched
