"""The state of each satellite, kept beside it as one small table per load.

The change test of a satellite load needs the newest rows of each parent only.
They are stored under <satellite>_state, in a folder named by the load after
which they hold, so that a repeated load still finds the state from before it.
A load that finds rows newer than the last state, because a run stopped between
the two, takes them into account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.timeslice import LoadTime
from vaultline.operators import vault as V
from vaultline.operators.staging import with_packed_keys, with_unpacked_keys
from vaultline.sources import storage
from vaultline.specs import SatSpec


def state_folder(root: str, sat: SatSpec) -> str:
    return f"{root.rstrip('/')}/{sat.table}_state"


def _name(load: LoadTime) -> str:
    return f"after_{load.year}_{load.rest.replace(' ', 'T').replace(':', '')}"


def stored_states(spark: SparkSession, folder: str) -> list[LoadTime]:
    """The loads whose state was written completely."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    loads = []
    for entry in files.listStatus(path) if files.exists(path) else []:
        name = entry.getPath().getName()
        if name.startswith("after_") and storage.path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            year, rest = name.removeprefix("after_").split("_")
            day, time = rest.split("T")
            loads.append(LoadTime(int(year), f"{day} {time[:2]}:{time[2:4]}:{time[4:]}"))
    return sorted(loads)


def read_state(stored: DataFrame, root: str, sat: SatSpec, before: LoadTime | None = None) -> DataFrame:
    """The satellite's state as its loads before `before` (default: all loads) left it.

    stored is the satellite itself.  Only rows newer than the last stored state are
    read from it; each load has files of its own, so the older ones are skipped by
    their load dates.
    """
    spark, folder = stored.sparkSession, state_folder(root, sat)
    rows = stored if before is None else stored.where(F.col("load_date") < before.column())
    known = [load for load in stored_states(spark, folder) if before is None or load < before]
    if not known:
        return V.satellite_state(rows, sat)
    newer = rows.where(F.col("load_date") > known[-1].column())
    schema = stored.select(sat.parent, sat.hashdiff, "load_date").schema
    state = spark.read.schema(schema).parquet(f"{folder}/{_name(known[-1])}")
    return state if newer.isEmpty() else V.advanced_state(state, newer, sat)


def write_state(stored: DataFrame, root: str, sat: SatSpec, load: LoadTime) -> int:
    """Store the state after `load`, from the state before it and the rows that it stored; returns its rows."""
    if any(known < load for known in stored_states(stored.sparkSession, state_folder(root, sat))):
        own = stored.where(F.col("load_date") == load.column())
        state = V.advanced_state(read_state(stored, root, sat, before=load), own, sat)
    else:
        rows = stored.select(sat.parent, sat.hashdiff, "load_date").where(F.col("load_date") <= load.column())
        state = with_unpacked_keys(V.satellite_state(with_packed_keys(rows), sat, storage.kept))
    return storage.write_table(state, f"{state_folder(root, sat)}/{_name(load)}", rebalance=False)
