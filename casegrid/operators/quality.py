"""Data-quality operators. Each returns a DataFrame that a job can write or check."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_month, utc_year
from casegrid.functions.scalar import blank_to_empty, composite_key
from casegrid.functions.sqltext import int_array, quote
from casegrid.operators.reshape import (
    LOCATION,
    collapse_locations,
    day_columns,
    melt_packed,
    pack_days,
    packed_wide,
)
from casegrid.operators.relational import nearly_unique_sums, top_k
from casegrid.operators.series import COUNTS, SMOOTHED


def stack_measures(df: DataFrame, keep: Sequence[str], measures: Sequence[str] = COUNTS) -> DataFrame:
    """One row per input row and measure: the ``keep`` columns, ``measure`` and ``value``."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    return df.select(*keep, F.inline(cells))


def summed_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = COUNTS) -> DataFrame:
    """One row per group and measure: the ``keys``, ``measure`` and ``value``, its sum (NULL if all are NULL).

    The columns are summed before they are stacked, so each input row is handled once.
    """
    return stack_measures(df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]), keys, measures)


def monthly_audit(trusted: DataFrame, pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Monthly totals of chosen (country, measure) pairs; every pair of every country when None.

    One row per pair and stored (ano, mes) in which the country has rows;
    ``total`` sums the measure over those rows, repeated rows included, NULL
    if all are NULL. Countries match exactly; the country filter reaches the
    Parquet scan.
    """
    source = trusted
    if pairs is not None:
        pairs = list(pairs)
        if not pairs:
            return trusted.sparkSession.createDataFrame(
                [], "pais string, measure string, ano int, mes int, total bigint"
            )
        source = trusted.filter(F.col("pais").isin(sorted({c for c, _ in pairs})))
    measures = COUNTS if pairs is None else [m for m in COUNTS if any(pm == m for _, pm in pairs)]
    totals = summed_measures(source, ["pais", "ano", "mes"], measures)
    if pairs is not None:
        wanted: Column = reduce(
            lambda a, b: a | b,
            [(F.col("pais") == c) & (F.col("measure") == m) for c, m in pairs],
        )
        totals = totals.filter(wanted)
    return totals.select("pais", "measure", "ano", "mes", F.col("value").alias("total"))


def refined_top_rows(refined: DataFrame, k: int = 20) -> DataFrame:
    """For each moving average, the ``k`` refined rows with the highest non-null value.

    Ranked 1..k by value descending, ties by pais then data. Each top-k is a
    ``TakeOrderedAndProject`` (a bounded heap per task, then one merge), so no
    full sort or shuffle of the refined table happens.
    """
    tops = []
    for measure in SMOOTHED.values():
        top = top_k(refined, measure, k, ("pais", "data")).select(
            F.lit(measure).alias("measure"), "pais", "data", F.col(measure).alias("value")
        )
        tops.append(top)
    stacked = reduce(DataFrame.unionByName, tops)
    w = Window.partitionBy("measure").orderBy(F.desc("value"), "pais", "data")
    return stacked.select("measure", F.row_number().over(w).alias("rank"), "pais", "data", "value")


# Name of each wide measure table and its column in the trusted table.
MEASURES = {
    "confirmed": "quantidade_confirmados",
    "deaths": "quantidade_mortes",
    "recovered": "quantidade_recuperados",
}
TRUSTED_ROW = (
    "pais",
    "estado",
    "latitude",
    "longitude",
    "data",
    *COUNTS,
    "ano",
    "mes",
)


def _null_sum(values: Column) -> Column:
    """Sum of an array's non-null elements; NULL when every element is NULL."""
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x),
    )


def source_monthly_totals(wide: DataFrame, measure: str) -> DataFrame:
    """Per (country as stored, year, month): the sum of a wide table's cells, repeated rows
    included; NULL and '' countries are groups of their own; all-NULL sums are NULL.

    Each row is first folded into one partial sum per month (a few dozen
    values instead of one per day), and the grouped sum then combines partial
    sums on the map side.
    """
    months: dict[tuple[int, int], list[str]] = {}
    for d in day_columns(wide):
        months.setdefault((d.day.year, d.day.month), []).append(d.name)
    parts = F.expr(
        "array("
        + ", ".join(
            f"named_struct('ano', {y}, 'mes', {m}, 'v', "
            f"aggregate({_sql_cells(cols)}, CAST(NULL AS BIGINT), "
            "(acc, x) -> CASE WHEN x IS NULL THEN acc ELSE coalesce(acc, 0L) + x END))"
            for (y, m), cols in sorted(months.items())
        )
        + ")"
    )
    folded = wide.select(F.col("country_region").alias("pais"), F.inline(parts))
    return folded.groupBy("pais", "ano", "mes").agg(F.sum("v").alias("source_total")).withColumn(
        "measure", F.lit(measure)
    )


def reconcile_monthly_totals(sources: dict[str, DataFrame], trusted: DataFrame) -> DataFrame:
    """Monthly totals per country and measure, source cells against trusted rows.

    A group missing on one side gets NULL there; ``matches`` is true when both
    sides have the group and the totals are equal or both NULL.
    """
    src = reduce(DataFrame.unionByName, [source_monthly_totals(df, m) for m, df in sources.items()])
    src = src.withColumn("_s", F.lit(True))
    names = F.create_map(*[x for m, c in MEASURES.items() for x in (F.lit(c), F.lit(m))])
    tgt = (
        summed_measures(trusted, ["pais", "ano", "mes"], list(MEASURES.values()))
        .withColumnRenamed("value", "trusted_total")
        .withColumn("measure", names[F.col("measure")])
        .withColumn("_t", F.lit(True))
    )
    cond = (
        (src["measure"] == tgt["measure"])
        & src["pais"].eqNullSafe(tgt["pais"])
        & (src["ano"] == tgt["ano"])
        & (src["mes"] == tgt["mes"])
    )
    j = src.join(tgt, cond, "full")
    both = src["_s"].isNotNull() & tgt["_t"].isNotNull()
    return j.select(
        F.coalesce(src["measure"], tgt["measure"]).alias("measure"),
        F.when(src["_s"].isNotNull(), src["pais"]).otherwise(tgt["pais"]).alias("pais"),
        F.coalesce(src["ano"], tgt["ano"]).cast("int").alias("ano"),
        F.coalesce(src["mes"], tgt["mes"]).cast("int").alias("mes"),
        "source_total",
        "trusted_total",
        (both & src["source_total"].eqNullSafe(tgt["trusted_total"])).alias("matches"),
    )


def unpivot_checksum(sources: dict[str, DataFrame], trusted: DataFrame) -> DataFrame:
    """Per measure: cell count, sum of the wide cells, sum of their long form and sum of
    the trusted column (NULL as 0 everywhere), and whether the first two agree.

    The long form is that of the trusted build. The wide and long sums come from
    one scan per table: each row's cells are summed in the row and counted on its
    first day, so one aggregate over the long form yields the cell count and both sums.
    """
    zero = F.lit(0).cast("bigint")
    rows = []
    for measure, wide in sources.items():
        days = day_columns(wide)
        cells = _sql_cells(d.name for d in days)
        packed = wide.select(
            F.expr(cells).alias("vals"),
            F.expr(f"aggregate({cells}, 0L, (acc, x) -> acc + coalesce(x, 0L))").alias("_row_sum"),
        )
        melted = melt_packed(packed, days, ["_row_sum"])
        first_day = epoch_day("data") == F.lit(days[0].number if days else None)
        rows.append(
            melted.agg(
                F.count(F.lit(1)).alias("cells"),
                F.coalesce(F.sum(F.when(first_day, F.col("_row_sum"))), zero).alias("raw_sum"),
                F.coalesce(F.sum(F.coalesce("value", zero)), zero).alias("melted_sum"),
            ).withColumn("measure", F.lit(measure))
        )
    wide_side = reduce(DataFrame.unionByName, rows)
    names = F.create_map(*[x for m, c in MEASURES.items() for x in (F.lit(c), F.lit(m))])
    sums = summed_measures(trusted, [], list(MEASURES.values()))
    tgt = sums.select(names[F.col("measure")].alias("measure"), F.col("value").alias("trusted_sum"))
    out = wide_side.join(tgt, "measure", "left").withColumn(
        "trusted_sum", F.coalesce("trusted_sum", zero)
    )
    return out.select(
        "measure",
        "cells",
        "raw_sum",
        "melted_sum",
        "trusted_sum",
        (F.col("raw_sum") == F.col("melted_sum")).alias("melt_matches"),
    )


def location_pairs(wide: DataFrame) -> DataFrame:
    """Distinct (pais, estado) of a wide table, NULL read as ''."""
    return wide.select(
        blank_to_empty("country_region").alias("pais"), blank_to_empty("province_state").alias("estado")
    ).distinct()


def composite_key_collisions(sources: dict[str, DataFrame]) -> DataFrame:
    """(pais, estado) pairs whose underscore-joined key equals another pair's."""
    pairs = reduce(DataFrame.unionByName, [location_pairs(df) for df in sources.values()]).distinct()
    keyed = pairs.withColumn("composite_key", composite_key("pais", "estado"))
    n = F.count(F.lit(1)).over(Window.partitionBy("composite_key"))
    return keyed.withColumn("_n", n).filter(F.col("_n") > 1).select("composite_key", "pais", "estado")


def location_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Per (pais, estado) of any table: which tables report it and whether it reaches trusted."""
    flags = [f"in_{name}" for name in sources]
    parts = [
        location_pairs(df).select(
            "pais", "estado", *[F.lit(f == f"in_{name}").alias(f) for f in flags]
        )
        for name, df in sources.items()
    ]
    merged = reduce(DataFrame.unionByName, parts).groupBy("pais", "estado").agg(
        *[F.max(f).alias(f) for f in flags]
    )
    return merged.withColumn(
        "reaches_trusted", F.col("in_confirmed") & (F.col("pais") != "")
    )


def conflicting_duplicates(sources: dict[str, DataFrame]) -> DataFrame:
    """Locations (country, province as stored, NULLs equal) listed more than once in a table,
    with their number of rows, of distinct coordinate pairs, and whether all copies are equal."""
    parts = []
    for name, wide in sources.items():
        days = day_columns(wide, drop_invalid=True)
        extra = [c for c in wide.columns if c not in ("province_state", "country_region", "lat", "lon") and c not in {d.name for d in days}]
        rowval = F.struct("lat", "lon", pack_days(days).alias("vals"), *[F.col(f"`{c}`") for c in extra])
        g = wide.groupBy(F.col("country_region").alias("pais"), F.col("province_state").alias("estado")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("lat", "lon")).alias("coordinate_pairs"),
            F.count_distinct(rowval).alias("_versions"),
        )
        parts.append(
            g.filter(F.col("rows") > 1).select(
                F.lit(name).alias("source"),
                "pais",
                "estado",
                "rows",
                "coordinate_pairs",
                (F.col("_versions") == 1).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def trusted_rule_checks(trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate trusted rows. Returns (violations, clean rows).

    Violations: one row per input row and broken rule, named in ``rule``:
    'empty_country', 'null_day', 'calendar_mismatch', 'negative_count', and
    'repeated_row' for each copy after the first of an identical row. Clean
    rows are the rest: one copy of each row that breaks no per-row rule.
    Copies are counted within each batch before they are shuffled, so a row
    repeated many times never gathers in one task.
    """
    cols = list(TRUSTED_ROW)
    counted = nearly_unique_sums(trusted.select(*cols, F.lit(1).cast("bigint").alias("_copies")), ["_copies"])
    pais, data = F.col("pais"), F.col("data")
    differs = (F.col("ano") != utc_year(data)) | (F.col("mes") != utc_month(data))
    rules = {
        "empty_country": pais.isNull() | (pais == ""),
        "null_day": data.isNull(),
        "calendar_mismatch": F.col("ano").isNull() | F.col("mes").isNull() | F.coalesce(differs, F.lit(False)),
        "negative_count": reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in COUNTS]),
    }
    flags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()])
    flagged = counted.withColumn("_broken", F.filter(flags, lambda r: r.isNotNull()))
    per_row = flagged.select(
        *cols, "_copies", F.explode("_broken").alias("rule")
    ).select("rule", *cols, F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_x"))
    repeated = flagged.filter(F.col("_copies") > 1).select(
        F.lit("repeated_row").alias("rule"),
        *cols,
        F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int"))).alias("_x"),
    )
    violations = per_row.unionByName(repeated).drop("_x")
    clean = flagged.filter(F.size("_broken") == 0).select(*cols)
    return violations, clean


DROPPED_COLUMNS = ("source", "reason", "pais", "estado", "latitude", "longitude", "data", "value")


def _copies(n: Column) -> Column:
    """Generator of ``n`` identical rows (nothing for n <= 0)."""
    return F.explode(F.array_repeat(F.lit(1), F.greatest(n, F.lit(0)).cast("int")))


def dropped_cells(sources: dict[str, DataFrame]) -> DataFrame:
    """Every raw cell that the trusted build does not carry, with the reason.

    'no_country': confirmed cells whose country is NULL or ''. 'duplicate':
    among cells of one table, location and day, all but one cell holding
    the largest value. 'unmatched': deduplicated deaths or recovered cells
    whose (country, province, day) has no kept confirmed cell.

    Each table is reduced once to its distinct packed rows with their number
    of copies (partial aggregation collapses copies before the shuffle); every
    branch below starts from that aggregate, so Spark reuses its exchange
    instead of scanning the table again, and only locations listed more than
    once are unpivoted to look for duplicates.
    """
    parts = []
    anchor_keys = None
    anchor_days: set[int] = set()
    for name, wide in sources.items():
        days = day_columns(wide)
        versions = (
            packed_wide(wide, days, fill_country=False)
            .groupBy(*LOCATION, "vals")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        if name == "confirmed":
            pais = F.col("pais")
            empty = pais.isNull() | (pais == "")
            orphan = melt_packed(versions.filter(empty), days, [*LOCATION, "_n"])
            parts.append(
                orphan.select(
                    F.lit(name).alias("source"),
                    F.lit("no_country").alias("reason"),
                    *LOCATION,
                    "data",
                    "value",
                    _copies(F.col("_n")).alias("_x"),
                ).drop("_x")
            )
            versions = versions.filter(~empty)
            anchor_keys = versions.select("pais", "estado").distinct().withColumn("_anchored", F.lit(True))
            anchor_days = {d.number for d in days}
        loc_rows = F.sum("_n").over(Window.partitionBy(*LOCATION))
        repeated = versions.withColumn("_rows", loc_rows).filter(F.col("_rows") > 1)
        cells = melt_packed(repeated, days, [*LOCATION, "_n"])
        by_value = cells.groupBy(*LOCATION, "data", "value").agg(F.sum("_n").alias("_n"))
        best = F.max("value").over(Window.partitionBy(*LOCATION, "data"))
        kept = F.col("value").eqNullSafe(best)
        dups = by_value.withColumn("_drop", F.when(kept, F.col("_n") - 1).otherwise(F.col("_n")))
        parts.append(
            dups.select(
                F.lit(name).alias("source"),
                F.lit("duplicate").alias("reason"),
                *LOCATION,
                "data",
                "value",
                _copies(F.col("_drop")).alias("_x"),
            ).drop("_x")
        )
        if name != "confirmed":
            collapsed = collapse_locations(versions.select(*LOCATION, "vals"))
            if anchor_keys is not None:
                flagged = collapsed.join(anchor_keys, ["pais", "estado"], "left")
            else:
                flagged = collapsed.withColumn("_anchored", F.lit(None).cast("boolean"))
            cells = melt_packed(flagged, days, [*LOCATION, "_anchored"])
            day_known = _epoch_day_in(anchor_days) if anchor_days else F.lit(False)
            unmatched = cells.filter(F.col("_anchored").isNull() | ~day_known)
            parts.append(
                unmatched.select(
                    F.lit(name).alias("source"), F.lit("unmatched").alias("reason"), *LOCATION, "data", "value"
                )
            )
    return reduce(DataFrame.unionByName, parts).select(*DROPPED_COLUMNS)


def _epoch_day_in(numbers: set[int]) -> Column:
    return F.array_contains(int_array(sorted(numbers)), epoch_day("data"))


def _sql_cells(names) -> str:
    """SQL text of an array of the named cells as bigints."""
    return "array(" + ", ".join(f"CAST({quote(n)} AS BIGINT)" for n in names) + ")"
