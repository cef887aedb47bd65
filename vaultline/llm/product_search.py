"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length into classes, and classes into blocks.  The first
scores of a query come from the longest vectors and give it a threshold that its
tenth best score can't fall below.  A query then visits only the classes whose
longest vector could reach the threshold.  Within a block the threshold becomes
a least cosine: if that is high, the query's largest coordinate bounds the same
coordinate of any candidate (coordinate pruning); otherwise the length alone
bounds it (length pruning).  The products of what is left are computed exactly.

Components are taken as floor(scale * x), and scores must fit 64 bits.  Vectors
that are null, or hold a null, infinite or missing number, take no part.
Shorter vectors count as padded with zeros.  Ties go to the smaller vec_id.
A vec_id should stand for one row.  If it is repeated, it asks once, with the
vector that comes first by its bytes, never finds itself, and each of its rows
can be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.store import written

BLOCK_ROWS = 8192
QUERY_ROWS = 512
FIRST_ROWS = 2048
CLASSES_PER_DOUBLING = 8
# From this least cosine on, one coordinate tells more than the length.
HIGH_COSINE = 0.6
_EXACT = 2.0**53


def _matrix(packed: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(-1, width)


def _products(vectors: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """Exact inner products; reach is at least the product of the lengths."""
    if reach < _EXACT:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best, by score and then by the smaller id."""
    if len(scores) > 4 * k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def candidates(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, size: float, threshold: float) -> np.ndarray:
    """Places of the vectors of a block that may reach the threshold; lengths fall."""
    longest = float(lengths[0])
    if threshold <= 0 or size == 0 or longest == 0:
        return np.arange(len(lengths) if threshold <= 0 else 0)
    cosine = threshold / (size * longest) * (1 - 1e-9)
    if cosine > 1:
        return np.arange(0)
    n = int(np.searchsorted(-lengths, -threshold / size * (1 - 1e-9), "right"))
    if cosine < HIGH_COSINE:
        return np.arange(n)
    focus = int(np.abs(query).argmax())
    # A vector within the widest angle to the query is as far from the query's largest axis as the two angles allow.
    widest, axis = np.arccos(min(cosine, 1.0)), np.arccos(np.clip(query[focus] / size, -1, 1))
    low, high = np.cos(min(np.pi, axis + widest)) - 1e-6, np.cos(max(0.0, axis - widest)) + 1e-6
    direction = vectors[:n, focus] / lengths[:n]
    return np.flatnonzero((direction >= low) & (direction <= high))


def integer_vectors(table: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """vec_id, size (the length) and vector (packed integers) of all valid rows, and the number of components."""
    plain = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists(plain, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = table.where("vec_id is not null and embedding is not null").select("vec_id", plain.alias("embedding")).where(~bad)
    width = valid.agg(F.max(F.size("embedding"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            rows = np.zeros((batch.num_rows, max(width, 1)), np.int64)
            n = np.asarray(lists.value_lengths())
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            rows[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = values
            yield pa.record_batch([batch.column(0), pa.array(np.sqrt((rows.astype(float) ** 2).sum(1))), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "size", "vector"])

    return valid.mapInArrow(pack, "vec_id long, size double, vector binary"), max(width, 1)


def largest_products(table: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score: the k best other rows for each row where is_query holds."""
    vectors, width = integer_vectors(table, scale)
    vectors = written(vectors, "integer-vectors")
    length_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES_PER_DOUBLING)).otherwise(-1)
    classed = vectors.withColumn("class", length_class)
    classes = [(r["class"], r["longest"], -(-r["n"] // BLOCK_ROWS)) for r in classed.groupBy("class").agg(F.max("size").alias("longest"), F.count("*").alias("n")).collect()]
    longest = vectors.orderBy(F.desc("size"), "vec_id").limit(FIRST_ROWS).toArrow()
    start = (longest["vec_id"].to_numpy(), _matrix(longest["vector"], width), float(longest["size"][0].as_py()) if longest.num_rows else 0.0)

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block, top = start
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            least = np.full(len(sizes), -np.inf)
            for i, (vec_id, query) in enumerate(zip(batch.column(0).to_pylist(), _matrix(batch.column(2), width))):
                scores = _products(block, query, top * sizes[i])[ids != vec_id]
                if len(scores) >= k:
                    least[i] = np.partition(scores, len(scores) - k)[len(scores) - k]
            for name, most, blocks in classes:
                rows = np.flatnonzero(sizes * most >= least * (1 - 1e-9))
                for b in range(blocks):
                    # Queries go to a block in groups, packed into one row each.
                    for at in range(0, len(rows), QUERY_ROWS):
                        own = rows[at : at + QUERY_ROWS]
                        yield pa.record_batch(
                            [pa.array([name], pa.int64()), pa.array([b], pa.int64()), pa.array([batch.column(0).to_numpy()[own].tobytes()], pa.binary()),
                             pa.array([b"".join(batch.column(2).take(pa.array(own)).to_pylist())], pa.binary()), pa.array([least[own].tobytes()], pa.binary())],
                            ["to_class", "to_block", "ids", "queries", "least"],
                        )

    asking = vectors.where(F.expr(is_query)).groupBy("vec_id").agg(F.min(F.struct("vector", "size")).alias("one"))
    queries = asking.select("vec_id", "one.size", "one.vector").mapInArrow(first_scores, "to_class long, to_block long, ids binary, queries binary, least binary")
    blocks_of = F.create_map(*[F.lit(x) for name, _, n in classes for x in (name, n)]) if classes else F.create_map(F.lit(0), F.lit(1))
    blocks = classed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(blocks_of, F.col("class"))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if block.num_rows:
            block = block.sort_by([("size", "descending")])
            ids, lengths, rows = block["vec_id"].to_numpy(), block["size"].to_numpy(), _matrix(block["vector"], width)
            for group in asked.to_pylist():
                least = np.frombuffer(group["least"])
                for vec_id, query, threshold in zip(np.frombuffer(group["ids"], np.int64), np.frombuffer(group["queries"], np.int64).reshape(-1, width), least):
                    size = float(np.sqrt((query.astype(float) ** 2).sum()))
                    some = candidates(rows, lengths, query, size, threshold)
                    some = some[ids[some] != vec_id]
                    scores = _products(rows[some], query, size * lengths[0])
                    best = _best(scores, ids[some], k)
                    found.append(np.stack([np.full(len(best), vec_id), ids[some][best], scores[best]]))
        out = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"query_id": out[0], "vec_id": out[1], "score": out[2]})

    scored = blocks.groupBy("class", "block").cogroup(queries.groupBy("to_class", "to_block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return largest_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 100 = 0")


LARGEST_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
