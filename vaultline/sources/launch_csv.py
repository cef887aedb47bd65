"""Headerless launch CSV in year=Y/rocket=R folders.

The format: comma separated, CRLF line ends, a field quoted with '"' only when
it holds a comma, a quote or a line break, inner quotes doubled, booleans as
True/False, and NULL and '' both as an empty field.  Lines are put together
here and written as text, since a CSV writer would change line breaks within
fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators.launches import FIELDS

LINE_END = "\r\n"

READ_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n == "flight_number" else T.StringType()) for n in FIELDS]
    + [T.StructField("year", T.IntegerType()), T.StructField("rocket", T.StringType())]
)


def _line(rows: DataFrame) -> DataFrame:
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        if name == "launch_success":
            return F.initcap(text)
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)

    return rows.select(F.concat_ws(",", *[field(f) for f in FIELDS]).alias("line"), "year", "rocket")


def write_launch_csv(rows: DataFrame, base: str, folders: Iterable[tuple[int, str]]) -> list[tuple[int, str]]:
    """Replace the given (year, rocket) folders under `base` with the rows that belong to them.

    rows carry year, rocket and the ten fields.  Folders with rows are replaced
    in one partitioned write; listed folders without rows are cleared and left
    empty.  Other folders are untouched.  Returns the folders that got rows.
    """
    obs = Observation("launch_folders")
    lines = _line(rows).hint("rebalance", "year", "rocket")
    writer = (
        lines.observe(obs, F.collect_set(F.struct("year", "rocket")).alias("folders"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", LINE_END)
        .partitionBy("year", "rocket")
    )
    writer.text(base)
    filled = {(int(f["year"]), f["rocket"]) for f in obs.get["folders"]}
    empty = _line(rows).limit(0).drop("year", "rocket")
    for year, rocket in sorted(set(folders) - filled):
        empty.write.mode("overwrite").text(f"{base.rstrip('/')}/year={year}/rocket={rocket}")
    return sorted(filled)


def read_launch_csv(spark: SparkSession, base: str, year: int, rocket: str) -> DataFrame:
    """Rows of one year and rocket folder, typed; an empty field reads as NULL.

    Only that folder is listed and read (partition pruning on year and rocket).
    """
    raw = (
        spark.read.schema(READ_SCHEMA)
        .options(header="false", sep=",", quote='"', escape='"', multiLine="true", nullValue="", emptyValue="")
        .csv(base)
        .where((F.col("year") == year) & (F.col("rocket") == rocket))
    )
    success = (
        F.when(F.col("launch_success") == "True", F.lit(True))
        .when(F.col("launch_success") == "False", F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return raw.select(
        *[success.alias(f) if f == "launch_success" else F.nullif(F.col(f), F.lit("")).alias(f) if f != "flight_number" else F.col(f) for f in FIELDS]
    )
