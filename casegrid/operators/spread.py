"""From where an epidemic reached each place: nearest earlier places, and the paths they form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.operators.epidemics import EARTH_KM, on_globe
from casegrid.operators.location import first_case_day
from casegrid.operators.series import LOCATION
from casegrid.sources.workspace import stored

#: Space is halved twice per axis at each level, down to cubes of about a millimetre.
LEVELS = 12
CUBE_KM = 2.001 * EARTH_KM / 4**LEVELS
#: Places in a cube that are compared one by one.
FEW = 32
#: Distances closer to each other than this count as equal.
SAME_KM = 1e-6
AXES = ("x", "y", "z")


def _cube(axis: str, level: Column | int) -> Column:
    """Position of a place's cube on one axis."""
    finest = F.floor((F.col(axis) + 1.0005 * EARTH_KM) / CUBE_KM)
    return F.floor(finest / F.pow(F.lit(4.0), LEVELS - (F.lit(level) if isinstance(level, int) else level))).alias(f"c{axis}")


def _great_circle(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Distance in km between two places on the globe."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    inner = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def nearest_earlier(places: DataFrame) -> DataFrame:
    """For each ``latitude, longitude, first_day``, the nearest place with an earlier ``first_day``, if any.

    The search goes from large cubes to small ones. At each level a place keeps only cubes that hold an
    earlier place and may be nearer than the farthest corner of another such cube. Places at the same
    coordinates search once, and only the earliest of them can be found.
    """
    earliest = F.min(F.struct("first_day", "pais", "estado"))
    points = places.groupBy("latitude", "longitude").agg(earliest.alias("e")).select("latitude", "longitude", "e.*", *on_globe())
    points = stored(points, "places")
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    cubes = levels.groupBy("level", *(_cube(a, F.col("level")) for a in AXES)).agg(F.min("first_day").alias("earliest"), F.count("*").alias("n"))
    cubes = stored(cubes, "cubes")
    fullest = cubes.groupBy("level").agg(F.max("n").alias("n")).orderBy("level").collect()
    depth = next((r["level"] for r in fullest if r["n"] <= FEW), LEVELS if fullest else 0)

    asking = ["latitude", "longitude", "first_day"]
    near = places.select(*asking).distinct().select("*", *on_globe(), *(F.lit(0).cast("long").alias(f"c{a}") for a in AXES))
    for level in range(1, depth + 1):
        side = CUBE_KM * 4 ** (LEVELS - level)
        inner = cubes.where(F.col("level") == level).select("earliest", *(F.col(f"c{a}").alias(f"i{a}") for a in AXES), *(F.floor(F.col(f"c{a}") / 4).alias(f"c{a}") for a in AXES))
        found = near.join(inner, [f"c{a}" for a in AXES]).where("earliest < first_day")
        # From a place to the middle of a cube, along each axis.
        apart = [F.abs(F.col(a) + 1.0005 * EARTH_KM - (F.col(f"i{a}") + 0.5) * side) for a in AXES]
        low = F.sqrt(sum(F.pow(F.greatest(d - side / 2, F.lit(0.0)), 2) for d in apart))
        high = F.sqrt(sum(F.pow(d + side / 2, 2) for d in apart))
        bounded = found.withColumns({"low": low, "high": F.min(high).over(Window.partitionBy(*asking))})
        kept = bounded.where(F.col("low") <= F.col("high") + 1000 * SAME_KM)
        near = stored(kept.select(*asking, *AXES, *(F.col(f"i{a}").alias(f"c{a}") for a in AXES)), "near-cubes")

    origin = {"first_day": "o_day", "pais": "o_pais", "estado": "o_estado", "latitude": "o_lat", "longitude": "o_lon"}
    held = points.select(*(F.col(c).alias(o) for c, o in origin.items()), *(_cube(a, depth) for a in AXES))
    pairs = near.drop(*AXES).join(held, [f"c{a}" for a in AXES]).where("o_day < first_day")
    km = _great_circle("latitude", "longitude", "o_lat", "o_lon")
    ranked = pairs.withColumn("km", km).withColumn("about", F.round(F.col("km") / SAME_KM))
    best = ranked.groupBy(*asking).agg(F.min(F.struct("about", *origin.values(), "km")).alias("o"))
    return best.select(*asking, *(F.col(f"o.{o}").alias(f"origem_{c}") for c, o in origin.items() if c != "first_day"), F.col("o.km").alias("distancia_km"))


def walk_back(links: DataFrame) -> DataFrame:
    """Steps back to the start of each path, and how many paths lead through each node: ``id, steps, reached``.

    ``links`` has one row per node, with ``up`` the node before it or NULL. Each round doubles the distance
    that every node looks back, so a path of a thousand steps takes ten.
    """
    walk = stored(links.select("id", "up", F.col("up").isNotNull().cast("int").alias("steps"), F.lit(1).cast("long").alias("size")), "paths")
    while not walk.where("up is not null").isEmpty():
        more = walk.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"))
        ahead = walk.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("further"))
        longer = walk.join(ahead, "up", "left").join(more, "id", "left")
        walk = stored(
            longer.select("id", F.col("next").alias("up"), (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")),
            "paths",
        )
    return walk.select("id", "steps", (F.col("size") - 1).alias("reached"))


def spread_paths(trusted: DataFrame) -> DataFrame:
    """Each location with the nearest one that had cases on an earlier day, its probable origin.

    Of equally near ones the earliest counts, then the smallest name. ``geracao`` counts the steps back to
    a location of the very first day, ``alcancados`` the locations whose path leads through this one.
    Locations without cases or coordinates are left out.
    """
    first = first_case_day(trusted).where("first_day is not null and latitude is not null and longitude is not null")
    places = stored(first.select(*LOCATION, "first_day"), "first-days")
    linked = stored(places.join(nearest_earlier(places), ["latitude", "longitude", "first_day"], "left"), "origins")
    own, before = (F.struct(*(F.col(prefix + c).alias(c) for c in LOCATION)) for prefix in ("", "origem_"))
    linked = linked.withColumn("id", own)
    paths = walk_back(linked.select("id", F.when(F.col("distancia_km").isNotNull(), before).alias("up")))
    return linked.join(paths, "id").select(
        *LOCATION, "first_day", *(f"origem_{c}" for c in LOCATION), "distancia_km", F.col("steps").alias("geracao"), F.col("reached").alias("alcancados")
    )
