"""How an epidemic moves: reproduction numbers, waves, and clusters of rising places.

All three start from each location's daily increments. Country series are dense, one row per
calendar day, so their length is bounded by the calendar however many locations a country has.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_midnight
from casegrid.functions.scalar import guarded_ratio
from casegrid.operators.graph import components
from casegrid.operators.location import location_new_cases
from casegrid.operators.relational import spread_by
from casegrid.operators.series import LOCATION
from casegrid.sources.workspace import stored

EARTH_KM = 6371.0
#: Locations of a grid cell that are compared at once.
BLOCK = 100


def country_calendar_cases(trusted: DataFrame, increments: Mapping[str, str] = {"novos_confirmados": "casos"}) -> DataFrame:
    """``pais, day, casos`` for every calendar day from a country's first to its last present one.

    ``casos`` sums the increments of the country's locations; it may be negative, and is 0 without any.
    ``increments`` names the summed columns, here and in the result.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in increments.items()]
    daily = location_new_cases(trusted).groupBy("pais", epoch_day("data").alias("first")).agg(*sums)
    following = F.lead("first").over(Window.partitionBy("pais").orderBy("first"))
    days = F.sequence("first", F.coalesce(F.col("following") - 1, F.col("first")))
    spread = daily.withColumn("following", following).select("pais", "first", *increments.values(), F.explode(days).alias("day"))
    return spread.select("pais", "day", *(F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).alias(c) for c in increments.values()))


def infection_weights(mean: float, deviation: float, days: int) -> list[float]:
    """Share of infections passed on 1 to ``days`` days later, by the density of a gamma distribution."""
    shape, scale = (mean / deviation) ** 2, deviation**2 / mean
    density = [s ** (shape - 1) * math.exp(-s / scale) for s in range(1, days + 1)]
    return [d / sum(density) for d in density]


def effective_reproduction_number(trusted: DataFrame, mean: float = 4.7, deviation: float = 2.9, days: int = 20) -> DataFrame:
    """Per country and day, new cases of the last seven days over those expected from earlier ones.

    The expectation spreads each day's cases over the following days, weighted by the time between
    two linked infections (``mean`` and ``deviation`` in days). Days without cases and negative
    corrections count as 0. Both results are NULL on the first six days, the ratio also when nothing
    was expected.
    """
    in_order = Window.partitionBy("pais").orderBy("day")
    week = in_order.rowsBetween(-6, 0)
    cases = country_calendar_cases(trusted).withColumn("casos", F.greatest("casos", F.lit(0)))
    expected = sum((F.lag("casos", s, 0).over(in_order) * w for s, w in enumerate(infection_weights(mean, deviation, days), 1)), F.lit(0.0))
    spread = cases.withColumn("expected", expected)
    summed = spread.select("pais", "day", F.row_number().over(in_order).alias("n"), F.sum("casos").over(week).alias("new"), F.sum("expected").over(week).alias("expected"))
    full = F.col("n") >= 7
    return summed.select(
        "pais",
        utc_midnight(F.col("day")).alias("data"),
        F.when(full, F.col("new")).alias("novos_7_dias"),
        F.when(full & (F.col("expected") > 0), F.col("new") / F.col("expected")).alias("r_efetivo"),
    )


def death_delay(cases: np.ndarray, deaths: np.ndarray, longest: int = 42, least: int = 28) -> int | None:
    """By how many days weekly deaths follow weekly cases: the delay with the highest rank correlation.

    Both series hold one value a day. Of correlations equal to nine digits the shortest delay counts; None
    if no delay leaves ``least`` days with both sums, or if a series never changes.
    """
    weekly = [pd.Series(v).rolling(7).sum().to_numpy()[6:] for v in (cases, deaths)]
    best, found = -math.inf, None
    for delay in range(min(longest, len(weekly[0]) - least) + 1):
        early, late = (pd.Series(v).rank().to_numpy() for v in (weekly[0][: len(weekly[0]) - delay], weekly[1][delay:]))
        if np.ptp(early) and np.ptp(late):
            correlation = round(float(np.corrcoef(early, late)[0, 1]), 9)
            if correlation > best:
                best, found = correlation, delay
    return found


def deaths_after_cases(trusted: DataFrame) -> DataFrame:
    """Per country and month, deaths over the cases that they follow, at the country's own delay in days.

    ``casos`` counts the cases of ``atraso_dias`` earlier, none before the country's first day. It is NULL, as
    is ``letalidade``, if the country's series show no delay. A country's series has one row a day, so one
    task can hold it.
    """
    series = country_calendar_cases(trusted, {"novos_confirmados": "casos", "novos_mortes": "mortes"})

    def delayed(country: pd.DataFrame) -> pd.DataFrame:
        days = country.sort_values("day")
        delay = death_delay(days["casos"].to_numpy(), days["mortes"].to_numpy())
        earlier = days["casos"].astype("Int64")
        earlier = earlier * pd.NA if delay is None else earlier.shift(delay, fill_value=0)
        return days.assign(casos=earlier, atraso_dias=pd.array([delay] * len(days), "Int32"))

    daily = series.groupBy("pais").applyInPandas(delayed, "pais string, day int, casos long, mortes long, atraso_dias int")
    date = F.date_from_unix_date("day")
    monthly = daily.groupBy("pais", F.year(date).alias("ano"), F.month(date).alias("mes"), "atraso_dias").agg(F.sum("mortes").alias("mortes"), F.sum("casos").alias("casos"))
    ratio = F.when(F.col("casos") > 0, guarded_ratio("mortes", "casos"))
    return monthly.select("pais", "ano", "mes", "atraso_dias", "mortes", "casos", ratio.alias("letalidade"))


def epidemic_waves(trusted: DataFrame) -> DataFrame:
    """Each country's weeks split into waves, one for every peak of weekly new cases.

    A week is a peak if the series falls to half its value, or ends, before it is reached again, on
    both sides; of equal weeks the first counts. The lowest week between two peaks starts the later
    wave. Countries without a positive week have no waves.
    """
    monday = F.col("day") - F.pmod(F.col("day") + 3, F.lit(7))
    weekly = country_calendar_cases(trusted).groupBy("pais", monday.alias("week")).agg(F.sum("casos").alias("v"))
    # One entry a week, so an array per country stays short.
    series = weekly.groupBy("pais").agg(F.array_sort(F.collect_list(F.struct("week", "v"))).alias("weeks"))
    series = series.select("pais", F.col("weeks")[0]["week"].alias("first"), F.col("weeks.v").alias("v"))
    falls = "coalesce(2 * {} <= v[i - 1], true)"
    before = falls.format("try_element_at(filter(slice(v, 1, i - 1), x -> x >= v[i - 1] or 2 * x <= v[i - 1]), -1)")
    after = falls.format("try_element_at(filter(slice(v, i + 1, size(v)), x -> x > v[i - 1] or 2 * x <= v[i - 1]), 1)")
    peaks = series.withColumn("peaks", F.expr(f"filter(sequence(1, size(v)), i -> v[i - 1] > 0 and {before} and {after})")).where("size(peaks) > 0")
    between = "slice(v, peaks[k - 1] + 1, peaks[k] - peaks[k - 1] - 1)"
    lowest = f"peaks[k - 1] + cast(array_position({between}, array_min({between})) as int)"
    starts = peaks.withColumn("starts", F.expr(f"transform(peaks, (p, k) -> if(k = 0, 1, {lowest}))"))
    wave = "struct(k + 1 as onda, starts[k] as a, p as p, coalesce(get(starts, k + 1) - 1, size(v)) as b)"
    waves = starts.select("pais", "first", "v", F.inline(F.expr(f"transform(peaks, (p, k) -> {wave})")))
    at = lambda week: utc_midnight(F.col("first") + 7 * (F.col(week) - 1))
    return waves.select(
        "pais", "onda", at("a").alias("inicio"), at("p").alias("pico"), at("b").alias("fim"),
        F.expr("v[p - 1]").alias("casos_pico"), F.expr("aggregate(slice(v, a, b - a + 1), 0L, (total, x) -> total + x)").alias("casos"),
    )


def rising_locations(trusted: DataFrame) -> DataFrame:
    """Locations with coordinates that had more new cases in the last full week than in the week before.

    The last full week is the latest from Monday to Sunday that ends by the last day of the whole table.
    """
    last = trusted.agg(F.max(epoch_day("data"))).first()[0]
    sunday = -1 if last is None else last - (last + 4) % 7
    day, new = epoch_day("data"), F.coalesce("novos_confirmados", F.lit(0))
    weeks = [F.sum(F.when(day.between(end - 6, end), new).otherwise(0)).alias(name) for end, name in ((sunday, "casos"), (sunday - 7, "before"))]
    placed = trusted.where("latitude is not null and longitude is not null")
    # The first increment of these weeks needs the location's last day before them; older days change nothing.
    start = F.lit(sunday - 13)
    days = placed.groupBy(*LOCATION).agg(F.max(day).alias("last"), F.max(F.when(day < start, day)).alias("before"))
    oldest = days.where(F.col("last") >= start).agg(F.min("before")).first()[0]
    placed = location_new_cases(placed.where(day >= (start if oldest is None else F.lit(oldest))))
    return placed.groupBy(*LOCATION).agg(*weeks).where("casos > before").drop("before")


def on_globe() -> list[Column]:
    """Cartesian coordinates of a place in km, which know neither poles nor a 180th meridian."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(EARTH_KM * c).alias(n) for c, n in ((F.cos(lat) * F.cos(lon), "x"), (F.cos(lat) * F.sin(lon), "y"), (F.sin(lat), "z"))]


def outbreak_clusters(trusted: DataFrame, km: float = 300) -> DataFrame:
    """Rising locations, grouped over chains of neighbours at most ``km`` apart on the globe.

    Space is cut into cubes so small that all places in one are neighbours. One link joins two cubes,
    whatever the number of places in them, and cubes rather than places form the clusters.
    """
    reach = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    side = reach / math.sqrt(3)
    cube = F.xxhash64(*(F.floor(F.col(c) / side) for c in "xyz"))
    places = rising_locations(trusted).select("*", *on_globe())
    places = stored(places.withColumns({"cube": cube, **{f"c{c}": F.floor(F.col(c) / side) for c in "xyz"}}), "rising-locations")

    cubes = places.groupBy("cube", "cx", "cy", "cz").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("parts"))
    steps = F.expr("filter(flatten(flatten(transform(sequence(-2, 2), i -> transform(sequence(-2, 2), j -> transform(sequence(-2, 2), k -> struct(i, j, k)))))), s -> s > struct(0, 0, 0))")
    beside = cubes.select(F.col("cube").alias("a"), "cx", "cy", "cz", F.inline(steps).alias("i", "j", "k"))
    beside = beside.select("a", *((F.col(f"c{c}") + F.col(s)).alias(f"c{c}") for c, s in zip("xyz", "ijk")))
    pairs = stored(beside.join(cubes.select(F.col("cube").alias("b"), "cx", "cy", "cz"), ["cx", "cy", "cz"]).select("a", "b"), "neighbouring-cubes")

    part = F.pmod(F.xxhash64("x", "y", "z"), "parts")
    points = places.select("cube", "x", "y", "z").distinct().join(cubes.select("cube", "parts"), "cube")
    blocks = points.groupBy("cube", part.alias("part")).agg(F.collect_list(F.struct("x", "y", "z")).alias("p"))
    blocks = stored(blocks.select("cube", "part", "p.x", "p.y", "p.z"), "blocks-of-places")
    one, two = (blocks.select(F.col("cube").alias(own), *(F.col(c).alias(f"{c}_{own}") for c in ("part", *"xyz"))) for own in "ab")
    # Few bytes, much to compute: these rows need all tasks.
    met = spread_by(pairs.join(one, "a").join(two, "b"), "a", "b", "part_a", "part_b")

    @F.pandas_udf("boolean")
    def near(xa: pd.Series, ya: pd.Series, za: pd.Series, xb: pd.Series, yb: pd.Series, zb: pd.Series) -> pd.Series:
        squares = (sum(np.subtract.outer(u, v) ** 2 for u, v in zip(row[:3], row[3:])) for row in zip(xa, ya, za, xb, yb, zb))
        return pd.Series([bool((d <= reach**2 * (1 + 1e-12)).any()) for d in squares], dtype=bool)

    links = met.where(near(*(f"{c}_{own}" for own in "ab" for c in "xyz"))).select("a", "b").distinct()
    roots = stored(components(links), "outbreak-links")
    grouped = places.join(roots.withColumnRenamed("id", "cube"), "cube", "left").withColumn("foco", F.coalesce("root", "cube"))
    sizes = grouped.groupBy("foco").agg(F.count("*").alias("locais"), F.sum("casos").alias("casos_foco"))
    return grouped.join(sizes, "foco").select(*LOCATION, "casos", "foco", "locais", "casos_foco")
