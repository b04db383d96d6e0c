"""Type-2 slowly changing dimensions.

These forms share one semantics:

* :func:`scd2_from_extracts` builds the whole version history from every extract in one plan:
  per key, rows are ordered by extract time, a change of any tracked column (compared
  null-safely) starts a new version, and other columns take the values of the version's last
  row (updated in place while the version was open). Windows are partitioned by the natural
  key, whose rows number at most the number of extracts.
* :func:`touched_versions` compares one extract with the stored open versions and lists every
  version that it adds, closes or updates. :mod:`shopreel.sources.versions` stores them.
* :func:`scd2_apply` applies one extract to an existing dimension with a single full outer
  join against the open versions and reports new, updated and expired counts. Applying the
  same extract twice changes nothing.

Half-open intervals: a version is valid for ``effective_start <= t < effective_end``; a NULL
end is open.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopreel.functions.text import sha256_hex

OPEN_START = "1900-01-01 00:00:00"


def _null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def version_key(key: str, start: str) -> Column:
    """SHA-256 hex of ``key || '|' || start`` with start as ``yyyy-MM-dd HH:mm:ss``."""
    return sha256_hex(F.col(key), F.date_format(start, "yyyy-MM-dd HH:mm:ss"))


def latest_per_extract(extracts: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows of one extract share the calendar day of ``ts``; the latest row per key and day wins.

    The window is partitioned by the key alone (the last row of each day is the one whose
    next row falls on another day), so later per-key windows reuse the same partitioning.
    """
    w = Window.partitionBy(key).orderBy(ts)
    nxt = F.lead(F.to_date(ts)).over(w)
    return extracts.withColumn("_next_day", nxt).where(
        F.col("_next_day").isNull() | (F.col("_next_day") != F.to_date(ts))).drop("_next_day")


def scd2_from_extracts(extracts: DataFrame, key: str, tracked: Sequence[str], attrs: Sequence[str],
                       ts: str = "extracted_at", open_start: str = OPEN_START) -> DataFrame:
    """Version history of ``key`` from a stack of extracts.

    A key first seen in the earliest extract opens at ``open_start`` (so facts older than the
    first load still find a version); a key first seen later opens at its extract time.
    Returns ``key, *tracked, *attrs, effective_start, effective_end, is_current``.
    """
    rows = latest_per_extract(extracts, key, ts)
    first_extract = extracts.agg(F.min(F.to_date(ts)).alias("_first_day"))
    by_key = Window.partitionBy(key).orderBy(ts)
    prev = [F.lag(c).over(by_key) for c in tracked]
    changed = F.lit(False)
    for c, p in zip(tracked, prev):
        changed = changed | ~F.col(c).eqNullSafe(p)
    is_first = F.row_number().over(by_key) == 1
    flagged = rows.withColumn("_new_version", (is_first | changed).cast("int"))
    flagged = flagged.withColumn("_is_first", is_first)
    flagged = flagged.withColumn("_version", F.sum("_new_version").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    payload = F.struct(*[F.col(c) for c in (*tracked, *attrs)])
    versions = flagged.groupBy(key, "_version").agg(
        F.min(ts).alias("_start_ts"),
        F.max(F.when(F.col("_is_first"), F.to_date(ts))).alias("_first_seen_day"),
        F.max_by(payload, F.col(ts)).alias("_p"),
    )
    # The earliest extract day is a single value; joining a one-row aggregate is a broadcast.
    versions = versions.join(F.broadcast(first_extract), how="inner", on=F.lit(True))
    start = F.when(F.col("_first_seen_day").isNotNull() & (F.col("_first_seen_day") == F.col("_first_day")),
                   F.lit(open_start).cast("timestamp")).otherwise(F.col("_start_ts"))
    versions = versions.withColumn("effective_start", start)
    by_version = Window.partitionBy(key).orderBy("_version")
    versions = versions.withColumn("effective_end", F.lead("_start_ts").over(by_version))
    return versions.select(
        key, *[F.col(f"_p.{c}").alias(c) for c in (*tracked, *attrs)],
        "effective_start", "effective_end", F.col("effective_end").isNull().alias("is_current"),
    )


def changed_rows(incoming: DataFrame, dim: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Incoming rows whose tracked columns differ (null-safely) from the key's open version."""
    cur = dim.where(F.col("effective_end").isNull()).select(key, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    j = incoming.join(cur, key)
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    return j.where(differs).drop(*[f"_cur_{c}" for c in tracked])


def scd2_apply(dim: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str], attrs: Sequence[str],
               as_of: Column, open_start: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one extract (one row per key) to a version table.

    Returns the new version table and a one-row frame of ``new``, ``updated`` (in place),
    ``expired`` counts. Keys absent from ``incoming`` stay as they are. ``open_start`` is the
    start given to brand-new keys (defaults to ``as_of``).
    """
    cols = [key, *tracked, *attrs]
    open_start = as_of if open_start is None else open_start
    current = dim.where(F.col("effective_end").isNull())
    history = dim.where(F.col("effective_end").isNotNull())
    inc = incoming.select(*cols)
    j = current.alias("d").join(inc.alias("i"), F.col(f"d.{key}") == F.col(f"i.{key}"), "full_outer")
    tracked_change = _null_safe_differs(tracked, "d", "i")
    attr_change = _null_safe_differs(attrs, "d", "i") if attrs else F.lit(False)
    kind = (F.when(F.col(f"i.{key}").isNull(), F.lit("keep"))
            .when(F.col(f"d.{key}").isNull(), F.lit("new"))
            .when(tracked_change, F.lit("expire"))
            .when(attr_change, F.lit("update"))
            .otherwise(F.lit("keep")))
    j = j.withColumn("_kind", kind)

    def from_side(side: str, start: Column, end: Column) -> DataFrame:
        return [F.col(f"{side}.{c}").alias(c) for c in cols] + [start.alias("effective_start"), end.alias("effective_end")]

    null_ts = F.lit(None).cast("timestamp")
    keep = j.where("_kind = 'keep'").select(*from_side("d", F.col("d.effective_start"), F.col("d.effective_end")))
    updated = j.where("_kind = 'update'").select(*from_side("i", F.col("d.effective_start"), null_ts))
    closed = j.where("_kind = 'expire'").select(*from_side("d", F.col("d.effective_start"), as_of))
    opened = j.where("_kind = 'expire'").select(*from_side("i", as_of, null_ts))
    new = j.where("_kind = 'new'").select(*from_side("i", open_start, null_ts))
    out = (history.select(*cols, "effective_start", "effective_end")
           .unionByName(keep).unionByName(updated).unionByName(closed).unionByName(opened).unionByName(new)
           .withColumn("is_current", F.col("effective_end").isNull()))
    counts = j.agg(F.count_if(F.col("_kind").isin("new", "expire")).alias("new"),
                   F.count_if(F.col("_kind") == "update").alias("updated"),
                   F.count_if(F.col("_kind") == "expire").alias("expired"))
    return out, counts


def touched_versions(current: DataFrame, extract: DataFrame, key: str, tracked: Sequence[str], attrs: Sequence[str],
                     ts: str = "extracted_at", open_start: Column | None = None) -> DataFrame:
    """Every version that ``extract`` touches, as it is afterwards, with an ``action``.

    ``current`` holds the open versions. A key's last row in the extract (by ``ts``) counts. An unknown key
    gives a 'new' version, from ``open_start`` if given, else from its ``ts``. A change of a tracked column gives an
    'opened' version and the 'expired' one before it; a change of other columns alone an 'updated' one.
    Keys that don't change, or that the extract lacks, give no row.
    """
    cols = [*tracked, *attrs]
    latest = extract.groupBy(key).agg(F.max_by(F.struct(*cols, F.col(ts).alias("at")), ts).alias("i"))
    stored = current.select(F.col(key).alias("_key"), F.struct(*cols, F.col("effective_start").alias("at")).alias("d"), F.lit(True).alias("_known"))
    both = latest.join(stored, F.col(key).eqNullSafe(F.col("_key")), "left")

    def version(action: str, side: str, start: Column, end: Column | None = None) -> Column:
        return F.struct(F.lit(action).alias("action"), *[F.col(f"{side}.{c}").alias(c) for c in cols],
                        start.alias("effective_start"), (F.lit(None).cast("timestamp") if end is None else end).alias("effective_end"))

    at, since = F.col("i.at"), F.col("d.at")
    versions = (F.when(F.col("_known").isNull(), F.array(version("new", "i", at if open_start is None else open_start)))
                .when(_null_safe_differs(tracked, "d", "i"), F.array(version("expired", "d", since, at), version("opened", "i", at)))
                .when(_null_safe_differs(attrs, "d", "i"), F.array(version("updated", "i", since))))
    return both.select(key, F.inline(versions))


def validate_versions(dim: DataFrame, key: str) -> DataFrame:
    """Findings for keys without exactly one open version, gaps, overlaps and bad intervals.

    One row per finding: ``key, issue, at``. A well-formed dimension gives no rows.
    """
    w = Window.partitionBy(key).orderBy("effective_start")
    v = dim.select(key, "effective_start", "effective_end").withColumn("_next", F.lead("effective_start").over(w))
    per_key = dim.groupBy(key).agg(
        F.count_if(F.col("effective_end").isNull()).alias("_open"),
        F.max(F.when(F.col("effective_end").isNull(), F.col("effective_start"))).alias("_latest_open"),
    )
    no_open = per_key.where("_open = 0").select(key, F.lit("no_open").alias("issue"), F.lit(None).cast("timestamp").alias("at"))
    many = per_key.where("_open > 1").select(key, F.lit("many_open").alias("issue"), F.col("_latest_open").alias("at"))
    gap = v.where(F.col("_next").isNotNull() & (F.col("effective_end") < F.col("_next"))).select(
        key, F.lit("gap").alias("issue"), F.col("effective_end").alias("at"))
    overlap = v.where(F.col("_next").isNotNull() & (F.col("effective_end").isNull() | (F.col("effective_end") > F.col("_next")))).select(
        key, F.lit("overlap").alias("issue"), F.col("_next").alias("at"))
    bad = v.where(F.col("effective_end") <= F.col("effective_start")).select(
        key, F.lit("bad_interval").alias("issue"), F.col("effective_start").alias("at"))
    return no_open.unionByName(many).unionByName(gap).unionByName(overlap).unionByName(bad)
