"""What the trusted build leaves behind: rows that differ from the stored ones, places without a partner in confirmed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_midnight
from casegrid.functions.scalar import blank_to_empty
from casegrid.operators.align import TRUSTED_COLUMNS
from casegrid.operators.relational import filter_nonblank, nearly_unique_sums
from casegrid.operators.reshape import DayColumn, collapse_locations, day_columns, day_literals, packed_wide

MONTH = ("ano", "mes")


def compare_by_month(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per stored (ano, mes), the rows of two trusted tables and those without an equal partner.

    Rows are equal when all columns are, NULL equal to NULL and a NULL estado to ''. Equal rows are
    paired one to one: each distinct row is counted on both sides in one aggregate, so no side is
    joined and repeated rows collapse before the shuffle.
    """
    count = lambda n: F.lit(n).cast("bigint")
    sides = [
        table.select(*TRUSTED_COLUMNS, count(e).alias("e"), count(1 - e).alias("s")).withColumn("estado", blank_to_empty("estado"))
        for table, e in ((expected, 1), (stored, 0))
    ]
    rows = nearly_unique_sums(sides[0].unionByName(sides[1]), ["e", "s"])
    zero = F.lit(0).cast("bigint")
    months = rows.groupBy(*MONTH).agg(
        F.sum("e").alias("expected_rows"), F.sum("s").alias("stored_rows"),
        F.sum(F.greatest(F.col("e") - F.col("s"), zero)).alias("missing_rows"), F.sum(F.greatest(F.col("s") - F.col("e"), zero)).alias("surplus_rows"),
    )
    return months.withColumn("intact", (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0))


def country_active_cases(confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame) -> DataFrame:
    """Per country and day, the three totals over all places of each table, and the active cases.

    The measures meet per country, so a province that one table lacks loses nothing. Recoveries are
    NULL on days on which any of the country's places has stopped reporting them. Every country of
    any table has a row for each day of any table.

    A place has stopped on the days with a 0 after its first positive one, which is found once per place.
    """
    names = ("confirmados", "mortes", "recuperados")
    tables = dict(zip(names, (confirmed, deaths, recovered)))
    columns = {name: {d.day: d for d in day_columns(table)} for name, table in tables.items()}
    every = sorted(set().union(*columns.values()))
    parts = []
    for name, table in tables.items():
        own = columns[name]
        # A day that this table lacks is an empty column.
        lacking = [DayColumn(f"{day:d_%Y_%m_%d}", day) for day in every if day not in own]
        whole = table.selectExpr("*", *(f"CAST(NULL AS BIGINT) AS {d.name}" for d in lacking))
        days = sorted([*own.values(), *lacking], key=lambda d: d.day)
        places = collapse_locations(filter_nonblank(packed_wide(whole, days), ["pais"]))
        cells = F.arrays_zip(day_literals(days).alias("day"), F.col("vals").alias("v"))
        first = F.array_position(F.transform("vals", lambda v: F.coalesce(v > 0, F.lit(False))), True)
        began = F.when(first > 0, F.element_at(day_literals(days), first.cast("int")))
        cells = places.select("pais", "vals", began.alias("began")).select("pais", "began", F.inline(cells))
        off = F.coalesce((F.col("v") == 0) & (F.col("day") > F.col("began")), F.lit(False)) if name == "recuperados" else F.lit(False)
        parts.append(cells.select("pais", "day", off.alias("off"), *(F.col("v").alias(n) if n == name else F.lit(None).cast("bigint").alias(n) for n in names)))
    daily = reduce(DataFrame.unionByName, parts).groupBy("pais", "day").agg(*(F.sum(n).alias(n) for n in names), F.bool_or("off").alias("off"))
    daily = daily.withColumn("recuperados", F.when(~F.col("off"), F.col("recuperados")))
    return daily.select("pais", utc_midnight(F.col("day")).alias("data"), *names, (F.col("confirmados") - F.col("mortes") - F.col("recuperados")).alias("ativos"))


def _folded(name: str) -> Column:
    """A name as it is compared loosely: without case, and without white space at its ends."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def match_unlinked_locations(confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame) -> DataFrame:
    """Places of deaths and recovered that confirmed lacks, why, and the confirmed place each probably is.

    ``status`` is ``spelling`` if only case or outer white space differ, ``country`` if confirmed lacks
    the country, ``level`` if one side lists the whole country and the other its provinces, else
    ``province``. A partner is named only if it is the only candidate.
    """

    def places(wide: DataFrame) -> DataFrame:
        named = wide.select(blank_to_empty("country_region").alias("pais"), blank_to_empty("province_state").alias("estado"))
        return named.where("pais != ''").distinct().withColumns({"p": _folded("pais"), "e": _folded("estado")})

    known = places(confirmed)
    listed = reduce(DataFrame.unionByName, [places(table).withColumn("source", F.lit(name)) for name, table in (("deaths", deaths), ("recovered", recovered))])
    lacking = listed.join(known, ["pais", "estado"], "left_anti")
    alike = known.groupBy("p", "e").agg(F.count("*").alias("n"), F.min("pais").alias("pais_confirmado"), F.min("estado").alias("estado_confirmado"))
    countries = known.groupBy("p").agg(F.bool_and(F.col("e") == "").alias("whole"))
    joined = lacking.join(alike, ["p", "e"], "left").join(countries, "p", "left")
    status = F.when(F.col("n").isNotNull(), "spelling").when(F.col("whole").isNull(), "country").when((F.col("e") == "") | F.col("whole"), "level").otherwise("province")
    only = lambda c: F.when(F.col("n") == 1, F.col(c)).alias(c)
    return joined.select("source", "pais", "estado", status.alias("status"), F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"), only("pais_confirmado"), only("estado_confirmado"))
