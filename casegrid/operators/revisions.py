"""The revision feed: late and revised daily figures per location and day.

A message may arrive twice with the same ``report_id`` (and equal in every
column). A key is (pais, estado with NULL read as '', data); rows without a
country are ignored. The newest revision of a key is the one with the
greatest ``reported_at``, ties broken by the greatest ``report_id``; picking
it is a grouped ``max`` over a struct that starts with those two fields, so
resent copies change nothing and partial aggregation keeps hot keys cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import MICROS_PER_DAY, utc_midnight, utc_month, utc_year
from casegrid.functions.scalar import blank_to_empty, guarded_ratio
from casegrid.operators.relational import spread_by_month
from casegrid.operators.series import COUNTS, LOCATION

KEY = ("pais", "estado", "data")
LATEST_COLUMNS = (
    "pais",
    "estado",
    "data",
    "report_id",
    "reported_at",
    "latitude",
    "longitude",
    *COUNTS,
)
MICROS_PER_HOUR = 3_600_000_000


def keyed_revisions(rev: DataFrame) -> DataFrame:
    """Revisions with a country, ``estado`` read as '' when NULL."""
    return rev.filter(F.col("pais").isNotNull()).withColumn("estado", blank_to_empty("estado"))


def month_key(year: str | F.Column, month: str | F.Column) -> F.Column:
    """A calendar month as one number, such as 202103."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return year * 100 + month


def distinct_messages(rev: DataFrame) -> DataFrame:
    """One row per ``report_id`` (copies of a message are equal in every column)."""
    return rev.dropDuplicates(["report_id"])


def latest_revisions(rev: DataFrame, by_month: bool = False) -> DataFrame:
    """The newest revision of each key, with its report id, time, coordinates and counts.

    With ``by_month`` the rows come arranged for a table stored by month.
    """
    newest = F.max(
        F.struct("reported_at", "report_id", "latitude", "longitude", *COUNTS)
    ).alias("_n")
    keyed = keyed_revisions(rev)
    grouped = spread_by_month(keyed, "pais", "estado").groupBy("_month", "_share", *KEY) if by_month else keyed.groupBy(*KEY)
    picked = grouped.agg(newest)
    return picked.select(*KEY, *[F.col(f"_n.{c}").alias(c) for c in LATEST_COLUMNS[3:]])


def lateness_micros() -> F.Column:
    return F.unix_micros("reported_at") - F.unix_micros("data")


def resend_report(rev: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their number of copies."""
    grouped = rev.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("pais", "estado", "data", "reported_at")],
    )
    return grouped.filter(F.col("copies") > 1)


def with_lateness(rev: DataFrame, limit_days: float) -> DataFrame:
    """Distinct messages with their lateness in days and whether it exceeds ``limit_days``."""
    days = lateness_micros() / F.lit(float(MICROS_PER_DAY))
    return distinct_messages(rev).select(
        "report_id",
        "pais",
        "estado",
        "data",
        "reported_at",
        days.alias("lateness_days"),
        (days > F.lit(float(limit_days))).alias("late"),
    )


def lateness_bucket(days: F.Column) -> F.Column:
    """Bucket a whole-day lateness: '<0', '0-1', '2-7', '8-30' or '31+'."""
    return (
        F.when(days < 0, F.lit("<0"))
        .when(days <= 1, F.lit("0-1"))
        .when(days <= 7, F.lit("2-7"))
        .when(days <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )


def revision_lateness_profile(rev: DataFrame) -> DataFrame:
    """Per country (NULL its own group), distinct messages per lateness bucket and their share."""
    days = F.floor(lateness_micros() / F.lit(MICROS_PER_DAY))
    bucketed = distinct_messages(rev).select("pais", lateness_bucket(days).alias("bucket"))
    counts = bucketed.groupBy("pais", "bucket").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("pais"))
    return counts.withColumn("share", guarded_ratio("messages", total))


def lateness_quantiles(rev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country (NULL its own group), the exact message count and approximate
    50th, 90th and 99th percentiles of lateness in hours."""
    hours = (lateness_micros() / F.lit(float(MICROS_PER_HOUR))).alias("h")
    msgs = distinct_messages(rev).select("pais", hours)
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    agg = msgs.groupBy("pais").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select(
        "pais",
        "messages",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def revision_change_log(rev: DataFrame) -> DataFrame:
    """Every distinct revision of each key in (reported_at, report_id) order, numbered from 1,
    with the change in confirmed count from the previous version.

    Resent copies are dropped first (partial aggregation on the map side), then one
    shuffle on the key serves the window.
    """
    keyed = keyed_revisions(rev).dropDuplicates().repartition(*KEY)
    w = Window.partitionBy(*KEY).orderBy("reported_at", "report_id")
    c = F.col("quantidade_confirmados")
    return keyed.select(
        *KEY,
        F.row_number().over(w).alias("version"),
        "report_id",
        "reported_at",
        c,
        (c - F.lag(c).over(w)).alias("delta_confirmados"),
    )


def revision_conflicts(rev: DataFrame) -> DataFrame:
    """Keys whose newest messages share one ``reported_at`` yet differ in a count."""
    keyed = keyed_revisions(rev).dropDuplicates().repartition(*KEY)
    newest = F.max("reported_at").over(Window.partitionBy(*KEY))
    tied = keyed.withColumn("_newest", newest).filter(F.col("reported_at") == F.col("_newest"))
    grouped = tied.groupBy(*KEY).agg(
        F.max("reported_at").alias("reported_at"),
        F.count(F.lit(1)).alias("messages"),
        F.sort_array(F.collect_list("report_id")).alias("report_ids"),
        F.size(F.collect_set(F.struct(*COUNTS))).alias("_versions"),
    )
    return grouped.filter(F.col("_versions") > 1).drop("_versions")


TRUSTED_COLUMNS = (
    "pais",
    "estado",
    "latitude",
    "longitude",
    "data",
    *COUNTS,
    "ano",
    "mes",
)


def upsert_revisions(trusted: DataFrame, rev: DataFrame, rows: int = 0) -> DataFrame:
    """The trusted table with the newest revisions merged in.

    A trusted row with a revision takes the newest one's non-null counts (other
    columns as stored); the newest revision of a key without trusted rows becomes a
    new row; trusted rows without a revision pass unchanged. Also returns, in column
    ``_changed``, whether the row was updated or inserted, so a writer can rewrite
    only the touched partitions, and in ``_stored`` whether it was there before.

    Both tables meet in one shuffle that leaves the rows arranged by month. Pass the number
    of their ``rows`` if they may be too many for the session's partitions.
    """
    stored = trusted.select(*TRUSTED_COLUMNS, F.lit(True).alias("_stored"))
    revised = keyed_revisions(rev).select(
        *LOCATION, "data", *COUNTS, utc_year("data").alias("ano"), utc_month("data").alias("mes"), F.lit(False).alias("_stored"), "reported_at", "report_id"
    )
    both = spread_by_month(stored.unionByName(revised, allowMissingColumns=True), "pais", blank_to_empty("estado"), rows=rows)
    # A revision without a day matches no stored row, not even one without a day.
    apart = ~F.col("_stored") & F.col("data").isNull()
    newest_first = [F.col(c).desc_nulls_last() for c in ("reported_at", "report_id", *COUNTS, "latitude", "longitude")]
    key = Window.partitionBy("_month", "_share", "pais", blank_to_empty("estado"), "data", apart).orderBy("_stored", *newest_first)
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = both.withColumns(
        {"_newest": F.first(F.when(~F.col("_stored"), F.struct(*COUNTS))).over(whole), "_known": F.max("_stored").over(whole), "_n": F.row_number().over(key)}
    )
    counts = {m: F.coalesce(F.col(f"_newest.{m}"), F.col(m)) for m in COUNTS}
    changed = reduce(lambda a, b: a | b, [~counts[m].eqNullSafe(F.col(m)) for m in COUNTS], ~F.col("_stored"))
    return matched.where("_stored or (not _known and _n = 1)").select(
        *LOCATION, "data", *[counts[m].alias(m) for m in COUNTS], "ano", "mes", changed.alias("_changed"), "_stored"
    )


def month_end_totals_as_known(rev: DataFrame) -> DataFrame:
    """Per country and month's end, confirmed totals as known then, and the same figures after all revisions.

    ``corte`` is the first instant of a month. A location counts with its latest day reported before it;
    ``total_conhecido`` takes the newest message known by then, ``total_final`` the newest of the whole feed.
    Messages without a country, a count, a day or a time are ignored.

    Each location keeps one row per month in which its known figure changes, so no message is repeated
    for the months in which it stays known.
    """
    confirmed = F.col("quantidade_confirmados")
    sent = keyed_revisions(rev).where(confirmed.isNotNull() & F.col("data").isNotNull() & F.col("reported_at").isNotNull())
    month = lambda ts: utc_year(ts) * 12 + utc_month(ts) - 1
    last = F.lit(sent.agg(F.max(month("data"))).first()[0]).cast("int") + 1
    newest = F.max(F.struct("reported_at", "report_id", confirmed.alias("figure")))
    final = sent.groupBy(*KEY).agg(newest["figure"].alias("final"))

    known_from = (month(F.greatest("data", "reported_at")) + 1).alias("corte")
    steps = sent.groupBy("pais", "estado", known_from).agg(F.max(F.struct("data", "reported_at", "report_id", confirmed.alias("figure"))).alias("k"))
    in_order = Window.partitionBy("pais", "estado").orderBy("corte")
    known = steps.where(F.col("corte") <= last).select(
        "pais", "estado", "corte", F.coalesce(F.lead("corte").over(in_order) - 1, last).alias("until"),
        F.max("k").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("k"),
    )
    figures = known.select("pais", "estado", "corte", "until", "k.data", "k.figure").join(final, list(KEY))
    monthly = figures.select("pais", "figure", "final", F.explode(F.sequence("corte", "until")).alias("corte"))
    totals = monthly.groupBy("pais", "corte").agg(
        F.count("*").alias("locations"), F.sum("figure").alias("total_conhecido"), F.sum("final").alias("total_final")
    )
    first_day = F.make_date(F.floor(F.col("corte") / 12).cast("int"), (F.col("corte") % 12 + 1).cast("int"), F.lit(1))
    revised = F.when(F.col("total_conhecido") > 0, (F.col("total_final") - F.col("total_conhecido")) / F.col("total_conhecido"))
    return totals.select("pais", utc_midnight(F.unix_date(first_day)).alias("corte"), "locations", "total_conhecido", "total_final", revised.alias("revisao"))


def overwritten_figures(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Keys (pais, estado, data) whose summed counts differ between the stored trusted table and a new one.

    ``mudanca`` is ``new`` or ``removed`` for a key of one table only, else ``revised``; NULL differs from 0.
    Both tables are summed in one aggregate, so neither is joined, after one shuffle by month and place.
    """
    names = dict(zip(COUNTS, ("confirmados", "mortes", "recuperados")))
    sides = {"antes": stored, "depois": loaded}
    rows = [
        table.select(
            "pais", blank_to_empty("estado").alias("estado"), "data", F.lit(side).alias("side"),
            *[(F.col(m) if side == own else F.lit(None).cast("bigint")).alias(f"{n}_{own}") for m, n in names.items() for own in sides],
        )
        for side, table in sides.items()
    ]
    figures = [f"{n}_{side}" for n in names.values() for side in sides]
    has = {side: F.bool_or(F.col("side") == side).alias(side) for side in sides}
    both = spread_by_month(rows[0].unionByName(rows[1]), "pais", "estado")
    summed = both.groupBy("_month", "_share", *KEY).agg(*has.values(), *[F.sum(f).alias(f) for f in figures])
    differs = reduce(lambda a, b: a | b, [~F.col(f"{n}_antes").eqNullSafe(F.col(f"{n}_depois")) for n in names.values()])
    change = F.when(~F.col("antes"), "new").when(~F.col("depois"), "removed").when(differs, "revised")
    return summed.withColumn("mudanca", change).where("mudanca is not null").select(*KEY, "mudanca", *figures)
