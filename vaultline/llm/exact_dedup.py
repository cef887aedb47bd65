"""Exact duplicates of a new batch against an immutable snapshot, and within the batch.

A snapshot holds one row for each distinct text: its digest, the largest doc_id
and the number of rows, dealt into buckets by digest.  Each bucket has a static
binary-fuse filter.  A batch is first grouped on its own; then its digests pass
the filters, and only those that may be known join the snapshot's buckets, where
the whole SHA-256 digest and the length in bytes decide.

Null counts as an empty text.  Repeated rows are duplicates of each other.  Rows
without a doc_id are counted, and stay only if their whole group has no id.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import fuse_filter
from vaultline.llm.store import read_documents, written

# Digests in a bucket, which bounds the memory that building a filter takes.
BUCKET_ROWS = 500_000
_SAME = ["digest", "n_bytes"]


def text_digests(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))


def distinct_texts(digests: DataFrame, buckets: int) -> DataFrame:
    """One row for each distinct text: digest, n_bytes, keep_id, group_size, screen, bucket."""
    groups = digests.groupBy(*_SAME).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    screen = F.xxhash64("digest")
    return groups.select("*", screen.alias("screen"), F.pmod(screen, F.lit(buckets)).alias("bucket"))


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    def build(bucket: pa.Table) -> pa.Table:
        data = fuse_filter.build(bucket["screen"].to_numpy())
        return pa.table({"filter_bucket": bucket["bucket"][:1], "filter": pa.array([data], pa.binary())})

    return snapshot.select("bucket", "screen").groupBy("bucket").applyInArrow(build, "filter_bucket long, filter binary")


def screened(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The distinct texts of a batch, with may_be_known from the filters of their buckets."""

    def probe(texts: pa.Table, filters: pa.Table) -> pa.Table:
        hits = pa.array([False] * texts.num_rows, pa.bool_())
        if filters.num_rows and texts.num_rows:
            hits = pa.array(fuse_filter.may_contain(filters["filter"][0].as_py(), texts["screen"].to_numpy()))
        return texts.append_column("may_be_known", hits)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema) + ", may_be_known boolean"
    return batch.groupBy("bucket").cogroup(filters.groupBy("filter_bucket")).applyInArrow(probe, schema)


def merge_batch(snapshot: DataFrame, batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The distinct texts of snapshot and batch together."""
    checked = written(screened(batch, filters), "screened-digests")
    names = [*_SAME, "keep_id", "group_size"]
    known = checked.where("may_be_known").select(*_SAME, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    joined = known.join(snapshot.select(names), _SAME, "left")
    seen_again = joined.select(
        *_SAME, F.greatest("keep_id", "new_id").alias("keep_id"), (F.coalesce("group_size", F.lit(0)) + F.col("new_size")).alias("group_size")
    )
    untouched = snapshot.select(names).join(known.select(_SAME), _SAME, "left_anti")
    return seen_again.unionByName(untouched).unionByName(checked.where("not may_be_known").select(names))


def duplicate_groups(docs: DataFrame, in_snapshot: str) -> DataFrame:
    """Every row with its group of equal texts, the rows where in_snapshot holds being the snapshot.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    digests = written(text_digests(docs), "text-digests")
    buckets = max(1, -(-digests.count() // BUCKET_ROWS))
    old = F.coalesce(F.expr(in_snapshot), F.lit(False))
    snapshot = written(distinct_texts(digests.where(old), buckets), "snapshot")
    merged = merge_batch(snapshot, distinct_texts(digests.where(~old), buckets), snapshot_filters(snapshot))
    rows = digests.join(merged, _SAME)
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, the later half of the ids arriving as a new batch."""
    docs = read_documents(spark, source_dir)
    middle = docs.agg(F.percentile_approx("doc_id", 0.5).alias("id")).first()["id"] or 0
    return duplicate_groups(docs.select("doc_id", "text"), f"doc_id <= {middle}")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
