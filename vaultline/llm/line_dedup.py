"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without ASCII white space at its ends, A-Z in lower
case.  Keys of at least min_chars characters that occur in at least min_docs
documents lose all their lines, except in the document with the largest id that
holds them.  Only hashes of keys and positions of lines are shuffled; a
document's text meets its dropped positions once, and the lines between them
are put together again in their order.

A null or empty text is one empty line.  Rows that repeat a doc_id must repeat
its text and count as one document.  Rows without a doc_id keep all their lines.
Columns named n_lines and n_dropped are replaced; all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.store import read_documents, written

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line's key; null for short keys."""
    key = F.btrim(line, F.lit(_SPACE))
    only_ascii = F.octet_length(key) == F.length(key)
    key = F.when(only_ascii, F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))
    return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """docs with the remaining lines as text, and the counts n_lines and n_dropped."""
    exploded = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keyed = exploded.select("doc_id", "pos", _key_hash(F.col("line"), min_chars).alias("key")).where("key is not null")
    keyed = written(keyed.select("doc_id", "pos", "key.a", "key.b"), "line-keys")
    # The lines of a document lie in one partition, so the partial distinct comes before the shuffle.
    in_docs = keyed.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
    shared = in_docs.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs)
    # Names that no column of docs has, whatever docs brings along.
    apart = "_" * (1 + max(map(len, docs.columns)))
    all_lines, positions, of_doc = (name + apart for name in ("lines", "positions", "doc_id"))
    dropped = (
        keyed.join(shared, ["a", "b"])
        .where(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("pos")).alias(positions))
        .withColumnRenamed("doc_id", of_doc)
    )
    lines, gone = _lines(F.col("text")), F.col(positions)

    def between(k: Column) -> Column:
        """The lines after the (k-1)-th dropped position and before the k-th."""
        before = F.when(k > 0, F.get(gone, k - 1)).otherwise(-1)
        return F.slice(F.col(all_lines), before + 2, F.coalesce(F.get(gone, k), F.size(all_lines)) - before - 1)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between)), "\n")
    return (
        docs.drop("n_lines", "n_dropped")
        .join(dropped, F.col("doc_id") == F.col(of_doc), "left")
        .withColumn(all_lines, lines)
        .select(
            *[F.when(gone.isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
            F.size(all_lines).cast("long").alias("n_lines"),
            F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts of all documents, and the digest of what remains of each text."""
    out = drop_shared_lines(read_documents(spark, source_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


SHARED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
