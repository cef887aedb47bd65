"""Warehouse load: typed ODS, hashed stages and the insert-only Data Vault.

Folders under one warehouse root (a "database"):

* ods_<feed>          typed rows, partitioned by year, replaced a year at a time
* ods_reject_<feed>   rows strict typing refused, unchanged, partitioned by year
* dds_hub_<name>, dds_link_<name>, dds_sat_<name>_details   append-only vault

A yearly run replaces year Y in the five ODS tables, stages that year with
hash keys and one load_date, and appends to 7 hubs, then 5 links and 5
satellites.  A backfill gives the tables that yearly runs in increasing order
give: hubs and links in one pass each (a key's first year is an aggregate),
satellites one year after another where a single pass can't be exact, because each
year's change test compares with the state that the earlier years left (see
satellite_state).  Independent table loads of one step run as
concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.timeslice import LoadTime
from vaultline.operators import vault as V
from vaultline.operators.comparison import differing_rows
from vaultline.operators.conform import WAREHOUSE, rejected_rows, typed_rows
from vaultline.operators.staging import drop_views, register_year_views, stage, stage_columns, with_full_keys
from vaultline.plans.satellite_state import read_state, write_state
from vaultline.session import new_workspace
from vaultline.sources import storage
from vaultline.sources.jobs import run_concurrently
from vaultline.sources.tables import SCHEMAS, read_source
from vaultline.specs import FULL_MODEL, PAYMENTS_MODEL, STAGES, HubSpec, LinkSpec, SatSpec, VaultModel

FEEDS = ("payment", "billing", "issue", "traffic", "mdm")
STRICT_FEEDS = ("payment", "billing", "issue")


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def staged_inputs(spark: SparkSession, source_dir: str, feeds: Iterable[str] = FEEDS) -> dict[str, DataFrame]:
    """Staged input tables by feed name."""
    return {f: read_source(spark, source_dir, WAREHOUSE[f].source) for f in feeds}


# ------------------------------------------------------------------------ ODS


def load_ods_year(
    spark: SparkSession, staged: dict[str, DataFrame], root: str, year: int
) -> dict[str, int]:
    """Replace year `year` in the ODS and quarantine tables of the given feeds; returns rows per ODS table for that year."""

    def one(feed: str) -> tuple[str, int]:
        spec = WAREHOUSE[feed]
        if spec.valid is not None:
            storage.overwrite_year(rejected_rows(staged[feed], spec, year), _path(root, f"ods_reject_{feed}"), year)
        return f"ods_{feed}", storage.overwrite_year(typed_rows(staged[feed], spec, year), _path(root, f"ods_{feed}"), year)

    return dict(run_concurrently([lambda f=f: one(f) for f in staged]))


def load_ods_all_years(spark: SparkSession, staged: dict[str, DataFrame], root: str, clear: Iterable[int] = ()) -> dict[str, list[int]]:
    """Load every year present in the given feeds; returns the years each feed filled.

    Same tables as yearly runs over the union of those years: a year that one
    feed fills and another does not leaves the other's partition empty.  So do
    the years in `clear`.
    """

    def one(feed: str) -> tuple[str, list[int]]:
        spec = WAREHOUSE[feed]
        if spec.valid is not None:
            storage.overwrite_years(rejected_rows(staged[feed], spec), _path(root, f"ods_reject_{feed}"), rebalance=False)
        return feed, storage.overwrite_years(typed_rows(staged[feed], spec), _path(root, f"ods_{feed}"), rebalance=False)

    filled = dict(run_concurrently([lambda f=f: one(f) for f in staged]))
    years = sorted({y for ys in filled.values() for y in ys} | set(clear))
    for feed, got in filled.items():
        path = _path(root, f"ods_{feed}")
        stale = [y for y in years if y not in got and storage.path_exists(spark, f"{path}/year={y}")]
        if stale:
            storage.overwrite_years(typed_rows(staged[feed], WAREHOUSE[feed]).limit(0), path, stale)
    return filled


def _empty_staged(spark: SparkSession, feed: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[WAREHOUSE[feed].source])


# Schemas depend on the specs alone; each is derived once per process.
_SCHEMAS: dict[tuple[str, ...], T.StructType] = {}


def _cached(key: tuple[str, ...], derive: Callable[[], T.StructType]) -> T.StructType:
    if key not in _SCHEMAS:
        _SCHEMAS[key] = derive()
    return _SCHEMAS[key]


def ods_schema(spark: SparkSession, feed: str) -> T.StructType:
    return _cached(("ods", feed), lambda: typed_rows(_empty_staged(spark, feed), WAREHOUSE[feed]).schema)


def reject_schema(spark: SparkSession, feed: str) -> T.StructType:
    return _cached(("reject", feed), lambda: rejected_rows(_empty_staged(spark, feed), WAREHOUSE[feed]).schema)


def _stage_schema(spark: SparkSession, feed: str) -> T.StructType:
    def derive() -> T.StructType:
        return stage(typed_rows(_empty_staged(spark, feed), WAREHOUSE[feed]), STAGES[feed]).schema

    return _cached(("stage", feed), derive)


def table_schema(spark: SparkSession, table: str, model: VaultModel = FULL_MODEL) -> T.StructType:
    """Declared schema of a vault table of the model, derived from the stage specs."""

    def derive() -> T.StructType:
        for hub in model.hubs:
            if hub.table == table:
                empty = {f: spark.createDataFrame([], _stage_schema(spark, f)) for f in hub.feeds}
                return V.first_seen_hub_rows(V.hub_candidates(empty, hub), hub).schema
        for spec in list(model.links) + list(model.sats):
            if spec.table == table:
                return T.StructType([_stage_schema(spark, spec.feed)[c] for c in spec.columns])
        raise KeyError(table)

    return _cached(("vault", model.name, table), derive)


def read_ods(spark: SparkSession, root: str, feed: str) -> DataFrame:
    cols = [name for name, _ in WAREHOUSE[feed].columns] + ["year"]
    return storage.read_table(spark, _path(root, f"ods_{feed}"), ods_schema(spark, feed)).select(*cols)


def read_rejects(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return storage.read_table(spark, _path(root, f"ods_reject_{feed}"), reject_schema(spark, feed))


def stages_from_ods(
    spark: SparkSession, root: str, feeds: Iterable[str], load_date: dt.datetime | LoadTime | None = None, compact: bool = False
) -> dict[str, DataFrame]:
    """Hashed stages of the stored ODS tables, all years (slice by `year`).

    With `compact` they hold compact keys, which the vault loaders turn into hashes
    after their shuffles.
    """
    return {f: stage(read_ods(spark, root, f), STAGES[f], load_date, compact) for f in feeds}


def load_staging_tables(
    spark: SparkSession, staged: dict[str, DataFrame], root: str, clear: Iterable[int] = ()
) -> tuple[dict[str, DataFrame], dict[str, list[int]]]:
    """Type and store every year of the feeds once, and stage the stored rows.

    The stages are computed while they are read: a loader hashes only the keys of
    its own table, which takes less than storing and shuffling the hashes of all.
    Rejected rows go to quarantine.  Years in `clear` are emptied where a feed has
    no rows for them.  Returns the stages and the years each feed filled.
    """
    filled = load_ods_all_years(spark, staged, root, clear)
    return stages_from_ods(spark, root, staged), filled


def read_stage(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return stages_from_ods(spark, root, (feed,))[feed]


def stages_from_inputs(spark: SparkSession, source_dir: str, feeds: Iterable[str], compact: bool = False) -> dict[str, DataFrame]:
    """Hashed stages computed straight from the staged inputs, typed in the same plan.

    For jobs that need the vault but not the stored ODS tables: it saves
    writing and re-reading the typed rows.
    """
    staged = staged_inputs(spark, source_dir, feeds)
    return {f: stage(typed_rows(staged[f], WAREHOUSE[f]), STAGES[f], compact=compact) for f in staged}


def feed_years(stages: dict[str, DataFrame]) -> dict[str, list[int]]:
    """Years present in each stage (a small distinct over the year column, run concurrently)."""

    def years_of(feed: str) -> tuple[str, list[int]]:
        return feed, sorted(int(r[0]) for r in stages[feed].select("year").distinct().collect())

    return dict(run_concurrently([lambda f=f: years_of(f) for f in stages]))


# ---------------------------------------------------------------------- vault


def _read_vault(spark: SparkSession, root: str, table: str, like: DataFrame) -> DataFrame:
    return storage.read_table(spark, _path(root, table), like.schema)


def _hub_task(spark, root, stages, hub: HubSpec, stored_filter=None, load_date=None, dedupe_stored=False):
    def task() -> tuple[str, int]:
        cands = V.hub_candidates(stages, hub)
        shape = V.first_seen_hub_rows(cands, hub, load_date)
        stored = _read_vault(spark, root, hub.table, shape)
        basis = stored.where(stored_filter) if stored_filter is not None else stored
        rows = V.new_hub_rows(cands, basis, hub, load_date)
        if dedupe_stored:
            # EXCEPT compares by position, so align the columns first.
            rows = rows.select(*stored.columns).subtract(stored)
        return hub.table, storage.append_rows(rows, _path(root, hub.table))

    return task


def _link_task(spark, root, stages, link: LinkSpec, first_year_only: bool, stored_filter=None, dedupe_stored=False):
    def task() -> tuple[str, int]:
        if first_year_only:
            batch = V.first_year_link_rows(stages[link.feed].select(*link.columns, "year"), link)
        else:
            batch = V.link_batch(stages[link.feed], link)
        batch = with_full_keys(batch.drop("year"))
        stored = _read_vault(spark, root, link.table, batch)
        basis = stored.where(stored_filter) if stored_filter is not None else stored
        rows = V.new_link_rows(batch, basis, link)
        if dedupe_stored:
            # EXCEPT compares by position, so align the columns first.
            rows = rows.select(*stored.columns).subtract(stored)
        return link.table, storage.append_rows(rows, _path(root, link.table))

    return task


def _sat_task(spark, root, staged_year: DataFrame, sat: SatSpec, load: LoadTime, dedupe_stored=False):
    """Append one load to a satellite, compared with its state before the load, and store its state after it."""

    def task() -> tuple[str, int]:
        batch = with_full_keys(V.sat_batch(staged_year, sat))
        stored = _read_vault(spark, root, sat.table, batch)
        rows = V.new_sat_rows_by_state(batch, read_state(stored, root, sat, before=load), sat)
        if dedupe_stored:
            # EXCEPT compares by position, so align the columns first.
            rows = rows.select(*stored.columns).subtract(stored.where(F.col("load_date") == load.column()))
        appended = storage.append_rows(rows, _path(root, sat.table))
        if appended or dedupe_stored:
            write_state(_read_vault(spark, root, sat.table, batch), root, sat, load)
        return sat.table, appended

    return task


def _one_pass_sat_task(spark, root, stages, sat: SatSpec, years_by_feed: dict[str, list[int]]):
    """Load all years of a satellite in one job when that is exact; None when the year loop is needed.

    Exact when the target is still empty and each hashdiff belongs to one parent.
    """

    def task() -> tuple[str, int | None]:
        years = sorted(years_by_feed.get(sat.feed, []))
        path = _path(root, sat.table)
        if not years or storage.path_exists(spark, path):
            return sat.table, None
        history = stages[sat.feed].select(*sat.columns, "year")
        spans = None
        if not V.hashdiff_names_parent(stages[sat.feed], sat):
            spans = storage.kept(V.sat_spans(history, sat, years))
            if not V.hashdiff_is_functional(spans, sat):
                return sat.table, None
        rows = with_full_keys(V.satellite_history_rows(history, sat, years, spans, storage.kept))
        appended = storage.append_rows(rows, path)
        write_state(_read_vault(spark, root, sat.table, rows), root, sat, LoadTime.of_year(years[-1]))
        return sat.table, appended

    return task


def backfill_vault(
    spark: SparkSession,
    root: str,
    stages: dict[str, DataFrame],
    model: VaultModel = FULL_MODEL,
    years_by_feed: dict[str, list[int]] | None = None,
    tables: Collection[str] | None = None,
    one_pass_satellites: bool = True,
) -> dict[str, int]:
    """Bring the vault's tables up to date with every year of the stages, in increasing order.

    Returns rows appended per table.  `tables` limits the load to some tables.
    Satellites load all years in one job where that is exact (see
    operators.vault.satellite_history_rows), else one year after another;
    one_pass_satellites=False always takes the year loop.
    """
    wanted = set(tables) if tables is not None else set(model.tables)
    appended: dict[str, int] = {}
    # A table that already holds rows may hold part of this backfill (a run that
    # stopped): rows carrying these years' load dates are ignored when deciding
    # what to add, and only rows not stored yet are appended.
    existing = {t for t in wanted if storage.path_exists(spark, _path(root, t))}
    needs_years = bool(existing) or any(s.table in wanted for s in model.sats)
    if needs_years and not years_by_feed:
        years_by_feed = feed_years(stages)
    years_by_feed = years_by_feed or {}
    all_years = sorted({y for ys in years_by_feed.values() for y in ys})
    loaded = [LoadTime.of_year(y).column() for y in all_years]
    resume = {"stored_filter": F.col("load_date").isNull() | ~F.col("load_date").isin(loaded), "dedupe_stored": True}

    def extra(table: str) -> dict:
        return resume if table in existing and loaded else {}

    hub_link_tasks = [
        _hub_task(spark, root, stages, hub, **extra(hub.table)) for hub in model.hubs if hub.table in wanted
    ] + [
        _link_task(spark, root, stages, link, first_year_only=True, **extra(link.table))
        for link in model.links
        if link.table in wanted
    ]
    appended.update(dict(run_concurrently(hub_link_tasks)))

    sats = [s for s in model.sats if s.table in wanted]
    if sats:
        one_pass = {s.table: None for s in sats}
        if one_pass_satellites:
            one_pass = dict(run_concurrently([_one_pass_sat_task(spark, root, stages, s, years_by_feed) for s in sats]))
        appended.update({t: n for t, n in one_pass.items() if n is not None})
        sats = [s for s in sats if one_pass[s.table] is None]
        years = sorted({y for s in sats for y in years_by_feed.get(s.feed, [])})
        for sat in sats:
            appended[sat.table] = 0
        for year in years:
            # Resuming: the change test of year Y sees only what was stored before
            # Y's load, not rows that a stopped run stored for Y or later years.
            tasks = [
                _sat_task(spark, root, stages[s.feed].where(F.col("year") == year), s, LoadTime.of_year(year), s.table in existing)
                for s in sats
                if year in years_by_feed.get(s.feed, [])
            ]
            for table, rows in run_concurrently(tasks):
                appended[table] += rows
    return appended


def load_vault_year(
    spark: SparkSession,
    root: str,
    stages: dict[str, DataFrame],
    year: int,
    model: VaultModel = FULL_MODEL,
    tables: Collection[str] | None = None,
    retry_load_date: dt.datetime | LoadTime | None = None,
    load_date: dt.datetime | LoadTime | None = None,
    compact: dict[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Append what year `year` adds to the vault: hubs, then links, then satellites.

    `load_date` is the one that the stages were stamped with, where that is not
    1 January of the following year; hub rows get it too.

    The stage of each feed is exposed as the view ods_v_<feed>_<year> for the
    run and dropped afterwards.  With `retry_load_date`, stored rows carrying
    that load_date are ignored when deciding what the year adds, and a row is
    appended only if no equal row is stored, so a run that stopped part-way can
    be repeated with its own load_date.  `compact` are the same stages with compact
    keys; the loaders then read these, as they take less to shuffle.
    """
    wanted = set(tables) if tables is not None else set(model.tables)
    views = register_year_views(stages, year)
    try:
        if compact is None:
            year_stages = {f: spark.table(f"ods_v_{f}_{year}") for f in stages}
        else:
            year_stages = {f: staged.where(F.col("year") == year) for f, staged in compact.items()}
        stamp = load_date or retry_load_date
        load = LoadTime.of(stamp) if stamp is not None else LoadTime.of_year(year)
        ld = load.column() if stamp is not None else None
        if retry_load_date is not None:
            keep = F.col("load_date").isNull() | (F.col("load_date") != ld)
            extra = {"stored_filter": keep, "dedupe_stored": True}
        else:
            extra = {}
        counts: dict[str, int] = {}
        counts.update(dict(run_concurrently([_hub_task(spark, root, year_stages, h, load_date=ld, **extra) for h in model.hubs if h.table in wanted])))
        counts.update(
            dict(
                run_concurrently(
                    [_link_task(spark, root, year_stages, lk, False, **extra) for lk in model.links if lk.table in wanted]
                )
            )
        )
        counts.update(
            dict(
                run_concurrently(
                    [_sat_task(spark, root, year_stages[s.feed], s, load, bool(extra)) for s in model.sats if s.table in wanted]
                )
            )
        )
        return counts
    finally:
        drop_views(spark, views)


def vault_sizes(spark: SparkSession, root: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    """(table_name, rows) of every vault table of the model, read from storage."""
    parts = []
    for table in model.tables:
        n = read_vault(spark, root, table, model).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(n.select(F.lit(table).alias("table_name"), F.col("rows").cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_vault(spark: SparkSession, root: str, table: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    return storage.read_table(spark, _path(root, table), table_schema(spark, table, model))


def vault_differences(spark: SparkSession, root_a: str, root_b: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    """(table_name, pk, load_date, only_a, only_b): row copies that only one of two vaults holds."""
    keys = {h.table: h.pk for h in model.hubs} | {s.table: s.columns[0] for s in (*model.links, *model.sats)}

    def compare(table: str, pk: str) -> DataFrame:
        rows = differing_rows(*(read_vault(spark, root, table, model) for root in (root_a, root_b)), pk)
        return rows.select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, run_concurrently([lambda t=t, k=k: compare(t, k) for t, k in keys.items()]))


# --------------------------------------------------------------- whole jobs


def build_warehouse(spark: SparkSession, source_dir: str, root: str, model: VaultModel = FULL_MODEL, tables=None):
    """ODS tables for every year of the model's feeds, then the vault backfill.

    Returns (stages, appended rows per vault table).
    """
    stages, filled = load_staging_tables(spark, staged_inputs(spark, source_dir, model.feeds), root)
    compact = stages_from_ods(spark, root, model.feeds, compact=True)
    return stages, backfill_vault(spark, root, compact, model, years_by_feed=filled, tables=tables)


def load_warehouse_year(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    root: str,
    year: int,
    model: VaultModel = FULL_MODEL,
    tables: Collection[str] | None = None,
    load_date: dt.datetime | LoadTime | None = None,
) -> dict[str, int]:
    """One yearly warehouse run: replace year `year` in the ODS, stage it, append to the vault.

    Appended rows carry `load_date`, by default 1 January of the following year;
    it must be later than every load_date stored before.  Returns rows in each ODS table's year and rows appended to each vault table.
    """
    counts = load_ods_year(spark, staged, root, year)
    stages, compact = (stages_from_ods(spark, root, staged, load_date, compact=c) for c in (False, True))
    counts.update(load_vault_year(spark, root, stages, year, model, tables, load_date=load_date, compact=compact))
    return counts


def build_corrected_vault(spark: SparkSession, source_dir: str, root: str, model: VaultModel = FULL_MODEL) -> dict[str, int]:
    """Load every year into an empty vault without the losses of the yearly load.

    No row has a NULL key, links keep the facts of every year, and a satellite
    row is left out only if its own parent's newest rows hold its hashdiff.
    Returns rows per table.
    """
    _, filled = load_staging_tables(spark, staged_inputs(spark, source_dir, model.feeds), root)
    stages = stages_from_ods(spark, root, model.feeds, compact=True)

    def hub_rows(hub: HubSpec) -> DataFrame:
        return with_full_keys(V.first_seen_hub_rows(V.hub_candidates(stages, hub), hub).where(F.col(hub.pk).isNotNull()))

    def link_rows(link: LinkSpec) -> DataFrame:
        return with_full_keys(V.link_batch(stages[link.feed], link).where(F.col(link.pk).isNotNull()).drop("year"))

    def sat_rows(sat: SatSpec) -> DataFrame:
        history = stages[sat.feed].select(*sat.columns, "year").where(F.col(sat.parent).isNotNull())
        return with_full_keys(V.satellite_history_rows(history, sat, filled[sat.feed], keep=storage.kept))

    loads = [(hub_rows, h) for h in model.hubs] + [(link_rows, lk) for lk in model.links] + [(sat_rows, s) for s in model.sats]
    return dict(
        run_concurrently([lambda f=f, t=t: (t.table, storage.append_rows(f(t), _path(root, t.table))) for f, t in loads])
    )


def retry_warehouse_year(
    spark: SparkSession, root: str, year: int, model: VaultModel = FULL_MODEL, load_date: dt.datetime | LoadTime | None = None
) -> dict[str, int]:
    """Repeat the vault step of a yearly run that stopped part-way, reusing its load_date.

    The ODS year is taken as written by the stopped run.  One writer per
    vault at a time: the retry must not run beside another load of the same root.
    """
    stages, compact = (stages_from_ods(spark, root, model.feeds, load_date, compact=c) for c in (False, True))
    return load_vault_year(spark, root, stages, year, model, retry_load_date=load_date or LoadTime.of_year(year), compact=compact)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows bigint")


def _ods_years(spark: SparkSession, root: str, feeds: Iterable[str]) -> list[int]:
    years: set[int] = set()
    for f in feeds:
        years |= {int(r[0]) for r in read_ods(spark, root, f).select("year").distinct().collect()}
    return sorted(years)


# ------------------------------------------------------------- query entries

_ODS_OUTPUT = {f: [n for n, _ in WAREHOUSE[f].columns] + ["year"] for f in FEEDS}


def _warehouse_ods(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    root = new_workspace(spark, f"ods-{feed}")
    load_ods_all_years(spark, staged_inputs(spark, source_dir, (feed,)), root)
    return read_ods(spark, root, feed).select(*_ODS_OUTPUT[feed])


def warehouse_payment_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments typed by the warehouse rules (exact decimal amounts), every year."""
    return _warehouse_ods(spark, source_dir, "payment")


def warehouse_billing_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing charges typed by the warehouse rules, every year."""
    return _warehouse_ods(spark, source_dir, "billing")


def warehouse_issue_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets typed by the warehouse rules (integer customer ids), every year."""
    return _warehouse_ods(spark, source_dir, "issue")


def warehouse_traffic_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic typed by the warehouse rules (event in whole seconds), every year."""
    return _warehouse_ods(spark, source_dir, "traffic")


def warehouse_mdm_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master sliced by registration year."""
    return _warehouse_ods(spark, source_dir, "mdm")


def rejected_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows refused by strict typing, quarantined, counted per feed, column and raw value."""
    root = new_workspace(spark, "rejects")
    load_ods_all_years(spark, staged_inputs(spark, source_dir, STRICT_FEEDS), root)
    parts = [read_rejects(spark, root, f).select("feed", "column_name", "raw_value") for f in STRICT_FEEDS]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejects.groupBy("feed", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def _stage_query(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return stage_columns(stages_from_inputs(spark, source_dir, (feed,))[feed], STAGES[feed])


def payment_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments staged with keys, hash keys, hashdiffs, load_date and effective_from."""
    return _stage_query(spark, source_dir, "payment")


def billing_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing charges staged with keys, hash keys, load_date and effective_from."""
    return _stage_query(spark, source_dir, "billing")


def issue_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets staged with keys, hash keys, the service hashdiff and load_date."""
    return _stage_query(spark, source_dir, "issue")


def traffic_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic staged with keys, hash keys, the device hashdiff, load_date and effective_from."""
    return _stage_query(spark, source_dir, "traffic")


def mdm_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master staged with the user key, its hash and the mdm hashdiff."""
    return _stage_query(spark, source_dir, "mdm")


def _hub_query(spark: SparkSession, source_dir: str, name: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    hub = next(h for h in model.hubs if h.name == name)
    root = new_workspace(spark, f"hub-{name}")
    stages = stages_from_inputs(spark, source_dir, hub.feeds, compact=True)
    backfill_vault(spark, root, stages, model, tables=[hub.table])
    return read_vault(spark, root, hub.table).select(*hub.columns)


def user_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_user after loading every year: users from all five feeds."""
    return _hub_query(spark, source_dir, "user")


def account_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_account after loading every year."""
    return _hub_query(spark, source_dir, "account")


def pay_doc_type_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_pay_doc_type after loading every year."""
    return _hub_query(spark, source_dir, "pay_doc_type")


def billing_period_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_billing_period after loading every year, from payments and billing."""
    return _hub_query(spark, source_dir, "billing_period")


def service_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_service after loading every year, from billing and issues."""
    return _hub_query(spark, source_dir, "service")


def tariff_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_tariff after loading every year."""
    return _hub_query(spark, source_dir, "tariff")


def device_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_hub_device_id after loading every year."""
    return _hub_query(spark, source_dir, "device_id")


def _link_query(spark: SparkSession, source_dir: str, name: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    link = next(lk for lk in model.links if lk.name == name)
    root = new_workspace(spark, f"link-{name}")
    stages = stages_from_inputs(spark, source_dir, (link.feed,), compact=True)
    backfill_vault(spark, root, stages, model, tables=[link.table])
    return read_vault(spark, root, link.table).select(*link.columns)


def payment_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_link_payment after loading every year: distinct rows of each payment key's first year."""
    return _link_query(spark, source_dir, "payment")


def user_account_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_link_user_account after loading every year."""
    return _link_query(spark, source_dir, "user_account")


def user_billing_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_link_user_billing_period_service_tariff after loading every year."""
    return _link_query(spark, source_dir, "user_billing_period_service_tariff")


def user_service_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_link_user_service after loading every year."""
    return _link_query(spark, source_dir, "user_service")


def user_device_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_link_user_device after loading every year."""
    return _link_query(spark, source_dir, "user_device")


def _sat_query(spark: SparkSession, source_dir: str, name: str, model: VaultModel = FULL_MODEL) -> DataFrame:
    sat = next(s for s in model.sats if s.name == name)
    root = new_workspace(spark, f"sat-{name}")
    stages = stages_from_inputs(spark, source_dir, (sat.feed,), compact=True)
    backfill_vault(spark, root, stages, model, years_by_feed=feed_years(stages), tables=[sat.table])
    return read_vault(spark, root, sat.table).select(*sat.columns)


def user_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_sat_user_details after loading every year: phone history per user."""
    return _sat_query(spark, source_dir, "user")


def pay_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_sat_pay_details after loading every year."""
    return _sat_query(spark, source_dir, "pay")


def service_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_sat_service_details after loading every year."""
    return _sat_query(spark, source_dir, "service")


def device_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_sat_device_details after loading every year."""
    return _sat_query(spark, source_dir, "device")


def mdm_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """dds_sat_mdm_details after loading every year."""
    return _sat_query(spark, source_dir, "mdm")


def satellite_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """After loading every year, the newest rows of each parent in the five satellites, as the next load reads them."""
    root = new_workspace(spark, "satellite-states")
    build_warehouse(spark, source_dir, root, tables=[s.table for s in FULL_MODEL.sats])
    parts = [
        read_state(read_vault(spark, root, s.table), root, s).select(
            F.lit(s.table).alias("table_name"), F.col(s.parent).alias("parent_pk"), F.col(s.hashdiff).alias("hashdiff"), "load_date"
        )
        for s in FULL_MODEL.sats
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every year in increasing order into an empty vault; final rows of all 17 tables."""
    root = new_workspace(spark, "warehouse")
    build_warehouse(spark, source_dir, root)
    return vault_sizes(spark, root)


def warehouse_backfill_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every year loaded without NULL keys, lost link facts or suppressed satellite rows; rows of all 17 tables."""
    return _counts_frame(spark, build_corrected_vault(spark, source_dir, new_workspace(spark, "corrected-vault")))


def vault_row_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the vault of the yearly loads and the corrected one differ, by table, key and load."""
    plain, corrected = (new_workspace(spark, name) for name in ("plain-vault", "corrected-vault"))
    build_warehouse(spark, source_dir, plain)
    build_corrected_vault(spark, source_dir, corrected)
    return vault_differences(spark, plain, corrected)


def _load_years_before(spark: SparkSession, staged: dict[str, DataFrame], root: str, year: int) -> None:
    """The ODS of all years, and a vault that holds every year before `year`."""
    load_ods_all_years(spark, staged, root)
    stages = stages_from_ods(spark, root, staged, compact=True)
    backfill_vault(spark, root, {f: s.where(F.col("year") < year) for f, s in stages.items()})


def warehouse_load_year_range(spark: SparkSession, source_dir: str, first: int = 2016, last: int = 2018) -> DataFrame:
    """Catch up after an outage: the yearly runs of `first` to `last`, one a day after the last year's end.

    Returns the rows of each run and table as warehouse_load_year does, and the
    load_date of appended rows.
    """
    root = new_workspace(spark, "warehouse-years")
    staged = staged_inputs(spark, source_dir)
    _load_years_before(spark, staged, root, first)
    out = []
    for year in range(first, last + 1):
        load_date = dt.datetime(last + 1, 1, 1) + dt.timedelta(days=year - first)
        for table, rows in sorted(load_warehouse_year(spark, staged, root, year, load_date=load_date).items()):
            out.append((year, table, rows, load_date if rows and table.startswith("dds_") else None))
    return spark.createDataFrame(out, "year int, table_name string, rows bigint, load_date timestamp_ntz")


def warehouse_load_year(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """The yearly run of `year` on a vault holding every earlier year; ODS rows and rows appended."""
    root = new_workspace(spark, "warehouse-year")
    staged = staged_inputs(spark, source_dir)
    _load_years_before(spark, staged, root, year)
    return _counts_frame(spark, load_warehouse_year(spark, staged, root, year))


def warehouse_retry_year(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Repeat a yearly run that stopped after the hubs and two links; vault sizes after the retry."""
    root = new_workspace(spark, "warehouse-retry")
    staged = staged_inputs(spark, source_dir)
    _load_years_before(spark, staged, root, year)
    stopped_after = [h.table for h in FULL_MODEL.hubs] + [lk.table for lk in FULL_MODEL.links[:2]]
    load_warehouse_year(spark, staged, root, year, tables=stopped_after)
    retry_warehouse_year(spark, root, year)
    return vault_sizes(spark, root)


def satellite_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the latest year's satellite loads append when run again one second later."""
    root = new_workspace(spark, "sat-rerun")
    stages, _ = build_warehouse(spark, source_dir, root)
    year = max(_ods_years(spark, root, FEEDS))
    again = LoadTime(year + 1, "01-01 00:00:01.000000")
    rerun, compact = (stages_from_ods(spark, root, FEEDS, load_date=again, compact=c) for c in (False, True))
    counts = load_vault_year(spark, root, rerun, year, tables=[s.table for s in FULL_MODEL.sats], load_date=again, compact=compact)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows_added bigint")


# -------------------------------------------------------- payments-only model


def _payments_build(spark: SparkSession, source_dir: str, tables=None) -> str:
    """Load every year of the payments-only model into its own database folder."""
    root = new_workspace(spark, "payments-model")
    stages = stages_from_inputs(spark, source_dir, PAYMENTS_MODEL.feeds, compact=True)
    backfill_vault(spark, root, stages, PAYMENTS_MODEL, years_by_feed=feed_years(stages), tables=tables)
    return root


def payments_model_hubs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments-only model's four hubs in one frame: hub, pk, key_text, load_date, record_source."""
    root = _payments_build(spark, source_dir, tables=[h.table for h in PAYMENTS_MODEL.hubs])
    parts = [
        read_vault(spark, root, h.table, PAYMENTS_MODEL).select(
            F.lit(h.name).alias("hub"),
            F.col(h.pk).alias("pk"),
            F.col(h.key).alias("key_text"),
            "load_date",
            "record_source",
        )
        for h in PAYMENTS_MODEL.hubs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payments_model_payment_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments-only model's payment link, which has no amount column."""
    link = PAYMENTS_MODEL.links[0]
    root = _payments_build(spark, source_dir, tables=[link.table])
    return read_vault(spark, root, link.table, PAYMENTS_MODEL).select(*link.columns)


def payments_model_pay_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments-only model's pay satellite, which stores the amount after pay_doc_num."""
    sat = PAYMENTS_MODEL.sats[1]
    root = _payments_build(spark, source_dir, tables=[sat.table])
    return read_vault(spark, root, sat.table, PAYMENTS_MODEL).select(*sat.columns)


def payments_model_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payments-only model for every year into its own database; final rows per table."""
    root = _payments_build(spark, source_dir)
    return vault_sizes(spark, root, PAYMENTS_MODEL)
