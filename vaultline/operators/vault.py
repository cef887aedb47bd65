"""Insert-only Data Vault loaders: hubs, links and satellites.

Each loader returns the rows to append to its table; writing them is the
caller's job.  Batches carry the `year` column of the stage.

Hubs keep one row per hash key, from the first year the key appears; a NULL
key never matches a stored one, so each year that has NULL keys adds one NULL
row.  Links keep every distinct row of a key's first year and nothing later.
Satellites add each batch row whose hashdiff is not among the newest stored
rows of the batch's parents (all rows of a parent's latest load, ties kept),
whatever the parent of the matching stored row.

Scale notes.  Hubs are a single grouped aggregate with partial aggregation, so a
hot key costs one partial row per partition.  Links find each key's first year
with an aggregate and keep matching rows with a join on (key, year); the
rows of frequent keys are dealt over many tasks for it.
Satellites never hold a parent's history in one task: the newest load per
parent is an aggregate, and the change test is an anti join on the hashdiff.
A yearly load compares with the satellite's state, the newest rows of each
parent, which is kept beside it, and so reads no history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.timeslice import load_date_of_year
from vaultline.operators.hot_keys import spread_join
from vaultline.operators.staging import with_full_keys
from vaultline.specs import STAGES, HubSpec, LinkSpec, SatSpec


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------------- hubs


def hub_candidates(stages: dict[str, DataFrame], hub: HubSpec) -> DataFrame:
    """(pk, key, record_source, year) from every stage that feeds the hub."""
    return _union(
        stages[feed].select(
            F.col(hub.pk).alias("pk"), F.col(hub.key).alias("key"), "record_source", "year"
        )
        for feed in hub.feeds
        if feed in stages
    )


def first_seen_hub_rows(candidates: DataFrame, hub: HubSpec, load_date=None) -> DataFrame:
    """One row per non-NULL key from its first year, and one NULL-key row per year that has any.

    A key's row carries the smallest record_source and then the smallest key
    text (binary order) among its first year's candidates; a NULL-key row
    carries the smallest record_source and the smallest non-NULL key text.
    """
    keyed = (
        candidates.where(F.col("pk").isNotNull())
        .groupBy("pk")
        .agg(F.min(F.struct("year", "record_source", "key")).alias("first"))
        .select(
            F.col("pk").alias(hub.pk),
            F.col("first.key").alias(hub.key),
            (load_date if load_date is not None else load_date_of_year("first.year")).alias("load_date"),
            F.col("first.record_source").alias("record_source"),
        )
    )
    nulls = (
        candidates.where(F.col("pk").isNull())
        .groupBy("year")
        .agg(F.min("key").alias("key"), F.min("record_source").alias("record_source"))
        .select(
            F.lit(None).cast("string").alias(hub.pk),
            F.col("key").alias(hub.key),
            (load_date if load_date is not None else load_date_of_year("year")).alias("load_date"),
            "record_source",
        )
    )
    return keyed.unionByName(nulls)


def new_hub_rows(
    candidates: DataFrame, stored: DataFrame, hub: HubSpec, load_date=None, drop_null_keys: bool = False
) -> DataFrame:
    """Hub rows to append: first-seen rows whose key is not stored yet.

    A NULL key never matches a stored one, so by default each run adds a NULL
    row again; drop_null_keys=True leaves NULL keys out instead.
    """
    rows = with_full_keys(first_seen_hub_rows(candidates, hub, load_date))
    if drop_null_keys:
        rows = rows.where(F.col(hub.pk).isNotNull())
    kept = rows.join(stored.select(hub.pk).where(F.col(hub.pk).isNotNull()), hub.pk, "left_anti")
    return kept.select(*rows.columns)


# ---------------------------------------------------------------------- links


def link_batch(staged: DataFrame, link: LinkSpec) -> DataFrame:
    """Distinct link rows per year (exact repeats within a year collapse)."""
    return staged.select(*link.columns, "year").distinct()


def first_year_link_rows(rows: DataFrame, link: LinkSpec) -> DataFrame:
    """Distinct rows of each non-NULL key's first year, plus every distinct NULL-key row; `year` kept.

    rows may hold repeats, which collapse here: a distinct before would shuffle all rows once more.
    """
    keyed = rows.where(F.col(link.pk).isNotNull())
    first = keyed.groupBy(link.pk).agg(F.min("year").alias("year"))
    # A key has one first year, so this is a semi join; Spark would move one of that kind before the shuffle into small parts.
    kept = spread_join(keyed, first, [link.pk, "year"], "inner", distinct=True).select(*rows.columns)
    return kept.unionByName(rows.where(F.col(link.pk).isNull()).distinct())


def new_link_rows(batch: DataFrame, stored: DataFrame, link: LinkSpec, match_on: list[str] | None = None) -> DataFrame:
    """Batch rows whose key no stored row has; NULL keys never match and are always added.

    match_on widens the comparison from the link key to the given columns
    (compared NULL-safe), so that later facts of a known key are kept too.
    """
    if match_on:
        stored_rows = stored.select(*match_on).distinct()
        same = [batch[c].eqNullSafe(stored_rows[c]) for c in match_on]
        return batch.join(stored_rows, same, "left_anti").select(*batch.columns)
    stored_keys = stored.select(link.pk).where(F.col(link.pk).isNotNull())
    return batch.join(stored_keys, link.pk, "left_anti").select(*batch.columns)


def marked_link_facts(rows: DataFrame, link: LinkSpec) -> DataFrame:
    """Every distinct row of each year, with `lost`: whether its key came in an earlier year already.

    The insert-only link never stores the lost rows.
    """
    keyed = rows.where(F.col(link.pk).isNotNull())
    first = keyed.groupBy(link.pk).agg(F.min("year").alias("first_year"))
    facts = spread_join(keyed, first, [link.pk], "inner", distinct=True)
    marked = facts.withColumn("lost", F.col("year") > F.col("first_year")).drop("first_year")
    return marked.unionByName(rows.where(F.col(link.pk).isNull()).distinct().withColumn("lost", F.lit(False)))


def lost_link_facts(batch: DataFrame, link: LinkSpec) -> DataFrame:
    """(facts, lost): distinct yearly facts, and those dropped for coming after their key's first year."""
    return marked_link_facts(batch, link).agg(F.count(F.lit(1)).alias("facts"), F.count_if("lost").alias("lost"))


# ----------------------------------------------------------------- satellites


def sat_batch(staged_year: DataFrame, sat: SatSpec) -> DataFrame:
    """Distinct satellite rows of one year's stage."""
    return staged_year.select(*sat.columns).distinct()


def latest_rows(stored: DataFrame, parent: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """All stored rows of each non-NULL parent's newest load_date (ties kept).

    keep may store the newest dates, so that those of few parents are broadcast.
    """
    keyed = stored.where(F.col(parent).isNotNull())
    newest = keep(keyed.groupBy(parent).agg(F.max("load_date").alias("load_date")))
    return keyed.join(newest, [parent, "load_date"], "left_semi")


def new_sat_rows(batch: DataFrame, stored: DataFrame, sat: SatSpec, match_parent: bool = False) -> DataFrame:
    """Batch rows whose hashdiff equals no hashdiff among the newest stored rows of the batch's parents.

    By default the hashdiff is compared whatever its parent, so one parent's
    stored row can suppress another's; match_parent=True compares
    (parent, hashdiff) instead, which is textbook change tracking.
    """
    parents = batch.select(sat.parent).where(F.col(sat.parent).isNotNull()).distinct()
    touched = stored.select(sat.parent, sat.hashdiff, "load_date").join(parents, sat.parent, "left_semi")
    latest = latest_rows(touched, sat.parent).where(F.col(sat.hashdiff).isNotNull())
    if match_parent:
        kept = batch.join(latest.select(sat.parent, sat.hashdiff), [sat.parent, sat.hashdiff], "left_anti")
    else:
        kept = batch.join(latest.select(sat.hashdiff), sat.hashdiff, "left_anti")
    return kept.select(*batch.columns)


def satellite_state(stored: DataFrame, sat: SatSpec, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """(parent, hashdiff, load_date): the distinct newest rows of each non-NULL parent, which later loads compare with."""
    return latest_rows(stored.select(sat.parent, sat.hashdiff, "load_date"), sat.parent, keep).distinct()


def advanced_state(state: DataFrame, added: DataFrame, sat: SatSpec) -> DataFrame:
    """The state after rows of later loads: parents among them get their new state, the others keep theirs."""
    newer = satellite_state(added, sat)
    return state.join(newer.select(sat.parent).distinct(), sat.parent, "left_anti").unionByName(newer)


def new_sat_rows_by_state(batch: DataFrame, state: DataFrame, sat: SatSpec) -> DataFrame:
    """new_sat_rows with the satellite's state in place of its stored rows."""
    parents = batch.select(sat.parent).where(F.col(sat.parent).isNotNull()).distinct()
    latest = state.join(parents, sat.parent, "left_semi").where(F.col(sat.hashdiff).isNotNull())
    return batch.join(latest.select(sat.hashdiff), sat.hashdiff, "left_anti").select(*batch.columns)


# ----------------------------------------------- satellite backfill, one pass


def sat_history_batch(staged: DataFrame, sat: SatSpec) -> DataFrame:
    """Distinct satellite rows per year of a multi-year stage (`year` kept)."""
    return staged.select(*sat.columns, "year").distinct()


def sat_spans(history: DataFrame, sat: SatSpec, years: Iterable[int]) -> DataFrame:
    """(parent, hashdiff, present): the sorted years, of those given, that each non-NULL hashdiff of a parent appears in.

    While rows are added up, a year is one bit of a number: unlike sets of years,
    numbers need neither a sort nor much memory.
    """
    years = sorted(years) or [0]
    blocks = [f"array({', '.join(map(str, years[i : i + 63]))})" for i in range(0, len(years), 63)]
    keyed = history.where(F.col(sat.hashdiff).isNotNull() & F.col("year").isin(years))
    # A year outside the block has position 0 and so no bit.
    bit = "CASE WHEN array_contains({0}, year) THEN shiftleft(1L, cast(array_position({0}, year) - 1 AS int)) ELSE 0L END"
    bits = [F.bit_or(F.expr(bit.format(block))).alias(f"bits{i}") for i, block in enumerate(blocks)]
    present = [F.expr(f"filter({block}, (y, i) -> getbit(bits{i}, i) = 1)") for i, block in enumerate(blocks)]
    return keyed.groupBy(sat.parent, sat.hashdiff).agg(*bits).select(sat.parent, sat.hashdiff, F.concat(*present).alias("present"))


def hashdiff_names_parent(staged: DataFrame, sat: SatSpec) -> bool:
    """True when hashdiffs are made of their parent's columns too, so that none can have two parents.

    That holds if no text among them has characters of the separator or the
    placeholder, which could make two lists of values one text.  It takes a scan,
    where hashdiff_is_functional has to group all hashdiffs.
    """
    hashed = STAGES[sat.feed].hashed
    sources = hashed[sat.hashdiff]
    if not {*hashed[sat.parent]} <= {*sources} <= {*staged.columns}:
        return False
    texts = [F.col(c) for c in sources if staged.schema[c].dataType.typeName() == "string"]
    return not texts or staged.where(F.concat_ws("", *texts).rlike(r"[|^]")).isEmpty()


def hashdiff_is_functional(rows: DataFrame, sat: SatSpec) -> bool:
    """True when every non-NULL hashdiff occurs under one parent only (NULL counting as one).

    Then a hashdiff can only ever match the latest rows of its own parent, so
    parents can be decided independently of each other.  rows are the history or its spans.
    """
    parent = F.col(sat.parent)
    parents = rows.where(F.col(sat.hashdiff).isNotNull()).groupBy(sat.hashdiff).agg(
        F.min(parent).alias("least"), F.max(parent).alias("most"), F.bool_or(parent.isNull()).alias("none")
    )
    return parents.where("least <> most OR (none AND least IS NOT NULL)").isEmpty()


def unchanged_years(spans: DataFrame, null_years: DataFrame, sat: SatSpec) -> DataFrame:
    """(parent, hashdiff, year): where loading all years in increasing order stores nothing, as nothing changed.

    null_years: the years in which a parent has rows without a hashdiff.  A parent's
    history is a scan over its own years on its distinct arrays of years (hashdiffs
    of the same years share one, so a hot parent stays small): in year y an array is
    stored when it holds y and is not among the parent's latest stored hashdiffs, the
    arrays stored in the parent's last year with a stored row.
    """
    p, h = sat.parent, sat.hashdiff
    spans = spans.where(F.col(p).isNotNull())
    per_parent = (
        spans.select(p, "present").distinct().groupBy(p).agg(F.collect_list("present").alias("spans"))
        .join(null_years, p, "left")
        .withColumn("null_years", F.coalesce("null_years", F.expr("slice(spans[0], 1, 0)")))
    )
    # The last year in `a` is the last one that stored the array's hashdiffs.
    fresh = "array_contains(m, y) AND NOT coalesce(try_element_at(a, -1) = acc.last, false)"
    scan = F.expr(
        f"""aggregate(
              array_sort(array_union(flatten(spans), null_years)),
              named_struct('last', cast(null AS int), 'adds', transform(spans, m -> slice(m, 1, 0))),
              (acc, y) -> CASE
                WHEN exists(zip_with(spans, acc.adds, (m, a) -> {fresh}), x -> x) OR array_contains(null_years, y)
                THEN named_struct('last', y, 'adds',
                       zip_with(spans, acc.adds, (m, a) -> CASE WHEN {fresh} THEN array_append(a, y) ELSE a END))
                ELSE acc END,
              acc -> acc.adds)"""
    )
    decided = per_parent.select(p, F.explode(F.arrays_zip(F.col("spans"), scan.alias("adds"))).alias("z")).select(
        p, F.col("z.spans").alias("present"), F.array_except("z.spans", "z.adds").alias("unchanged")
    )
    # A hashdiff of a single year is always stored, so most hashdiffs need no look-up.
    again = spans.where(F.size("present") > 1).join(decided.where(F.size("unchanged") > 0), [p, "present"])
    return again.select(p, h, F.explode("unchanged").alias("year"))


def satellite_history_rows(
    history: DataFrame, sat: SatSpec, years: list[int], spans: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Every row that loading `years` in increasing order into an empty satellite stores, in one job.

    Hashdiffs are compared within their parent, which equals the default change
    test only if hashdiff_is_functional(history, sat).  Rows whose hashdiff is the
    parent's latest already are left out (see unchanged_years).  Rows with a NULL
    hashdiff are always stored and make their year the parent's latest; rows with a
    NULL parent are always stored.  Repeats in history collapse.

    spans are the sat_spans of these years, where they are known.  keep may
    store the rows to leave out, so that a small table of them is broadcast.
    """
    p, h = sat.parent, sat.hashdiff
    history = history.where(F.col("year").isin(years))
    no_hashdiff = history.where(F.col(p).isNotNull() & F.col(h).isNull())
    null_years = no_hashdiff.groupBy(p).agg(F.sort_array(F.collect_set("year")).alias("null_years"))
    unchanged = keep(unchanged_years(sat_spans(history, sat, years) if spans is None else spans, null_years, sat))
    keyed = history.where(F.col(p).isNotNull() & F.col(h).isNotNull())
    # An anti join, written so that it stays after the shuffle into small parts; unchanged holds a row once.
    marked = spread_join(keyed, unchanged.withColumn("_unchanged", F.lit(True)), [p, h, "year"], "left", distinct=True)
    kept = marked.where(F.col("_unchanged").isNull()).select(*sat.columns)
    always = history.where(F.col(p).isNull() | F.col(h).isNull()).distinct().select(*sat.columns)
    return kept.unionByName(always)
