"""Staging: add business keys, hash keys, hashdiffs and load metadata to ODS rows.

One output row per ODS row, in a single projection with no shuffle.  The
frame keeps the ODS `year` column so that loaders can slice it; load_date is
1 January of the following year unless the run passes its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import full_key, hash_of_text, joined, normalised, packed_key, unpacked_key
from vaultline.functions.timeslice import LoadTime, load_date_of_year
from vaultline.specs import STAGES, StageSpec

# Texts of fewer bytes stand for their hashes in shuffles: they repeat other columns of the row, and hashes don't pack at all.
_COMPACT_LENGTH = 64

_KEYS = {c for spec in STAGES.values() for c in (*spec.key_columns, *(name for name, _ in spec.hashdiffs))}


def stage(ods: DataFrame, spec: StageSpec, load_date: dt.datetime | LoadTime | None = None, compact: bool = False) -> DataFrame:
    """Stage typed ODS rows (with their `year`) of one feed; columns in spec order, then `year`.

    With `compact`, hash keys and hashdiffs are compact keys, for rows that are
    shuffled before with_full_keys turns them into hashes.
    """
    keys = spec.hashed
    # Each value is normalised once and each text joined once, however many keys use it.
    plain = ods.withColumns({f"_{src}": normalised(src) for src in {s: None for srcs in keys.values() for s in srcs}})
    texts = plain.withColumns({f"_{name}": joined(*(F.col(f"_{s}") for s in srcs)) for name, srcs in keys.items()})
    exprs = [F.col(c) for c in spec.ods_columns]
    exprs += [F.col(src).cast("string").alias(f"{hub}_key") for hub, src in spec.hubs]
    exprs.append(F.lit(spec.record_source).alias("record_source"))
    exprs += [hash_of_text(F.col(f"_{name}"), len(srcs) > 1, compact, _COMPACT_LENGTH).alias(name) for name, srcs in keys.items()]
    if load_date is None:
        exprs.append(load_date_of_year("year").alias("load_date"))
    else:
        exprs.append(LoadTime.of(load_date).column().alias("load_date"))
    if spec.effective_from:
        exprs.append(F.col(spec.effective_from).alias("effective_from"))
    exprs.append(F.col("year"))
    return texts.select(*exprs)


def with_full_keys(rows: DataFrame) -> DataFrame:
    """The rows with hashes in place of the compact keys among their stage columns."""
    return rows.select(*(full_key(c).alias(c) if c in _KEYS else c for c in rows.columns))


def with_packed_keys(rows: DataFrame) -> DataFrame:
    """Stored vault rows with their hashes as bytes, half as long to shuffle; with_unpacked_keys undoes it."""
    return rows.select(*(packed_key(c).alias(c) if c in _KEYS else c for c in rows.columns))


def with_unpacked_keys(rows: DataFrame) -> DataFrame:
    return rows.select(*(unpacked_key(c).alias(c) if c in _KEYS else c for c in rows.columns))


def stage_columns(staged: DataFrame, spec: StageSpec) -> DataFrame:
    """The staged rows without the internal `year` column, in the published order."""
    return staged.select(*spec.columns)


def register_year_views(staged: dict[str, DataFrame], year: int) -> list[str]:
    """Expose each feed's stage of one year as a temporary view ods_v_<feed>_<year>."""
    names = []
    for feed, df in staged.items():
        name = f"ods_v_{feed}_{year}"
        df.where(F.col("year") == year).createOrReplaceTempView(name)
        names.append(name)
    return names


def drop_views(spark, names: list[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)
