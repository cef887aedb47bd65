"""Writers and readers for the lake, ODS and vault tables, stored as Parquet folders.

Year-partitioned tables are replaced one year at a time.  A year that has no
rows any more must still be cleared, which dynamic partition overwrite does not
do, so such years are overwritten explicitly with an empty partition.  Vault
tables are append-only; row counts are taken with an Observation during the
write itself, never by evaluating the delta again after the append (the delta
reads the table it is appended to).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from vaultline.session import new_workspace

YEAR = "year"

# Hash keys fill most of the vault, and only zstd packs their hexadecimal digits.
FILES = {"compression": "zstd"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stream_files(reader: DataStreamReader, spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Stream a Parquet table of a folder, whether it is one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{file_name}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in file_name and files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table, or an empty one with the schema when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def balanced(df: DataFrame, *cols: str) -> DataFrame:
    """Rebalance rows before a write so that adaptive execution sizes the output files.

    Small partitions are merged and large ones split to the advisory size, so a
    write neither sprays tiny files nor funnels a big year through one task.
    """
    return df.hint("rebalance", *cols)


def overwrite_year(df: DataFrame, path: str, year: int, column: str = YEAR) -> int:
    """Replace one partition (`column` = `year`) of a partitioned table with the rows of df.

    df holds the rows of that partition only and may be empty; the partition
    is cleared either way.  Returns the number of rows written.
    """
    obs = Observation(f"rows_{column}_{year}")
    body = df.drop(column) if column in df.columns else df
    counted = balanced(body).observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**FILES).parquet(f"{path.rstrip('/')}/{column}={year}")
    return int(obs.get["rows"])


def overwrite_years(
    df: DataFrame, path: str, years: Iterable[int] | None = None, column: str = YEAR, rebalance: bool = True
) -> list[int]:
    """Replace the year partitions of a table with the rows of df in one write.

    Partitions that df fills are replaced (dynamic partition overwrite); years
    listed in `years` that df leaves empty are cleared.  Other partitions stay
    as they were.  Returns the sorted years now written, empty ones included.

    rebalance=False saves the shuffle of all rows where a scan already deals them
    over tasks of a good size; each task then writes a file for every year it holds.
    """
    obs = Observation("years_written")
    (
        (balanced(df, column) if rebalance else df)
        .observe(obs, F.collect_set(column).alias("years"))
        .write.mode("overwrite")
        .options(**FILES)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    filled = {int(y) for y in obs.get["years"] if y is not None}
    empty = df.limit(0)
    cleared = {int(y) for y in (years or ()) if int(y) not in filled}
    for year in sorted(cleared):
        overwrite_year(empty, path, year, column)
    return sorted(filled | cleared)


def append_rows(df: DataFrame, path: str, rebalance: bool = False) -> int:
    """Append df to a table folder and return how many rows were appended.

    Vault deltas end in a join or aggregate whose output partitions adaptive
    execution already coalesces, so they are written as they are; pass
    rebalance=True for frames that come straight from a scan.
    """
    obs = Observation("appended")
    body = balanced(df) if rebalance else df
    body.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").options(**FILES).parquet(path)
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, rebalance: bool = True) -> int:
    """Write df as the whole content of a table folder; returns the rows written.

    rebalance=False is for frames that end in an aggregate or join, as in append_rows.
    """
    obs = Observation("written")
    body = balanced(df) if rebalance else df
    body.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**FILES).parquet(path)
    return int(obs.get["rows"])


def kept(rows: DataFrame) -> DataFrame:
    """The rows, stored in a folder of their own, for steps that read them more than once."""
    path = new_workspace(rows.sparkSession, "kept")
    append_rows(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """How many data files a table folder without partitions holds, and their bytes together."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, 0
    sizes = [f.getLen() for f in files.listStatus(folder) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return len(sizes), sum(sizes)
