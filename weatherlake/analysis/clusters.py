"""Groups of stations whose temperature runs alike through the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 100


def daily_courses(profiles: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per station with its temperature by hour of the day, and the names of these columns.

    A missing hour takes the mean of the stations that have it; an hour that no
    station has is left out.
    """
    names = [f"h{h}" for h in range(24)]
    wide = (profiles.select("station_id", F.concat(F.lit("h"), "hour_of_day").alias("h"), "temperature")
            .groupBy("station_id").pivot("h", names).agg(F.avg("temperature")))
    means = wide.agg(*[F.avg(n).alias(n) for n in names]).first().asDict()
    names = [n for n in names if means[n] is not None]
    return wide.select("station_id", *names).fillna({n: means[n] for n in names}), names


def _distances(names: list[str], centres: list[list[float]]) -> Column:
    """An array of squared distances to the centres."""
    return F.array(*[sum(((F.col(n) - x) ** 2 for n, x in zip(names, centre)), F.lit(0.0)) for centre in centres])


def _first_centres(courses: DataFrame, names: list[str], most: int) -> list[list[float]]:
    """Courses far from each other: after the first, always the one farthest from those chosen."""
    centres = [list(r) for r in courses.orderBy("station_id").select(*names).limit(1).collect()]
    while centres and len(centres) < most:
        far = courses.select(F.array_min(_distances(names, centres)).alias("d"), "station_id", *names)
        best = far.orderBy(F.desc("d"), "station_id").first()
        if best["d"] == 0:        # every different course has been chosen
            break
        centres.append([best[n] for n in names])
    return centres


def station_clusters(profiles: DataFrame, most: int = 3) -> DataFrame:
    """(station_id, cluster, distance): ``most`` clusters, or as many as there are different courses.

    ``profiles`` comes from ``heat_profiles``.  Stations go to the nearest centre and
    centres to the mean of their stations until none moves.  A centre that loses
    all stations takes the one farthest from its own, so no cluster is empty.
    Only the centres pass through the driver.
    """
    courses, names = daily_courses(profiles)
    courses = courses.checkpoint(eager=True)
    centres = _first_centres(courses, names, most)
    if not centres:
        return courses.select("station_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    for _ in range(ROUNDS):
        distances = _distances(names, centres)
        placed = courses.withColumn("d", F.array_min(distances)).withColumn(
            "cluster", (F.array_position(distances, F.col("d")) - 1).cast("int"))
        means = {r["cluster"]: [r[n] for n in names]
                 for r in placed.groupBy("cluster").agg(*[F.avg(n).alias(n) for n in names]).collect()}
        moved = [means.get(k) for k in range(len(centres))]
        if None in moved:
            far = placed.orderBy(F.desc("d"), "station_id").first()
            moved[moved.index(None)] = [far[n] for n in names]
            moved = [m or c for m, c in zip(moved, centres)]
        still = max(abs(a - b) for m, c in zip(moved, centres) for a, b in zip(m, c)) < 1e-9
        centres = moved
        if still:
            break
    return placed.select("station_id", "cluster", F.sqrt("d").alias("distance"))
