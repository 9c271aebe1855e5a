"""Nearest places on a sphere, found through a grid of cells in space.

Places become points on the unit sphere, and the space around it is cut into
cubes. All places within one cube edge of a place lie in its own cube or the
26 around it, at the poles and the date line too. Places whose neighbours
turn out to lie within that reach are done; the others look again with cubes
twice as wide. Dense regions are thus settled with small cubes, and no
place is ever compared with all others but a few remote ones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import write_table

EARTH_RADIUS_M = 6_371_000
AXES = ["x", "y", "z"]
#: Factor between the cube edges of two rounds.
WIDER = 2


def on_unit_sphere(places: DataFrame, *keep: str) -> DataFrame:
    """location_id (and columns to ``keep``) with the place's point on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.select(*keep, "location_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                         F.sin(lat).alias("z"))


def distance(a: str, b: str) -> Column:
    """Metres along the sphere between two points given as structs."""
    chord = F.sqrt(sum((F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in AXES))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))


def nearest_places(places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other places of each place, as location_id, neighbour, distance and metres.

    ``places`` has location_id (unique), latitude and longitude in degrees.
    Distances are compared in whole metres; equal ones go by lower id. With
    fewer than ``k`` other places, all of them are neighbours.
    """
    points = write_table(on_unit_sphere(places), "points")
    return nearest(points, points, k, others_only=True)


def nearest(asking: DataFrame, points: DataFrame, k: int, group: list[str] | None = None, others_only: bool = False) -> DataFrame:
    """The ``k`` of ``points`` nearest to each of ``asking``, both with location_id and x, y, z.

    With ``group`` columns, only points of the same group count, for example of
    the same day. With ``others_only``, a place is not its own neighbour.
    """
    group = group or []
    # Of points at one and the same spot, only the first few can be anyone's neighbours.
    first = Window.partitionBy(*group, *AXES).orderBy("location_id")
    targets = write_table(points.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n"), "targets")
    groups = targets.select(*group).distinct().count() if group else 1
    edge = math.sqrt(8 * math.pi * max(1, groups) / max(1, targets.count()))  # some two a cube, were they spread evenly
    key, waiting, found = [*group, "location_id"], asking, []
    while True:
        everywhere = edge >= 2
        best = write_table(nearest_in_reach(waiting, targets, edge, k, group, others_only), "neighbours")
        settled = best.groupBy(*key).agg(F.count("*").alias("n")).where(F.lit(everywhere) | (F.col("n") == k))
        found.append(best.join(settled, key, "left_semi"))
        if everywhere:
            break
        waiting = write_table(waiting.join(settled, key, "left_anti"), "waiting")
        if waiting.isEmpty():
            break
        edge *= WIDER
    return reduce(DataFrame.unionByName, found)


def nearest_in_reach(waiting: DataFrame, targets: DataFrame, edge: float, k: int, group: list[str],
                     others_only: bool) -> DataFrame:
    """The ``k`` nearest targets of each waiting place among those less than one cube ``edge`` away.

    They lie in its own cube and the cubes around it. Others that lie there are
    left out before the sort, since nearer ones may lie outside. From an edge of 2 on, all targets are in reach.
    """
    own = [F.floor(F.col(axis) / edge).alias(f"_{axis}") for axis in AXES]
    cells = targets.select(*group, F.col("location_id").alias("neighbour"), F.struct(*AXES).alias("there"), *own)
    asking = waiting.select(*group, "location_id", F.struct(*AXES).alias("here"), *own)
    for axis in AXES:
        around = F.explode(F.array(*(F.col(f"_{axis}") + step for step in (-1, 0, 1))))
        asking = asking.withColumn(f"_{axis}", around)
    pairs = asking.join(cells, [*group, *(f"_{axis}" for axis in AXES)])
    if others_only:
        pairs = pairs.where("location_id <> neighbour")
    pairs = pairs.select(*group, "location_id", "neighbour", distance("here", "there").alias("distance")).withColumn(
        "metres", F.round("distance").cast("long"))
    if edge < 2:
        pairs = pairs.where(F.col("metres") + 1 < 2 * EARTH_RADIUS_M * math.asin(edge / 2))
    order = Window.partitionBy(*group, "location_id").orderBy("metres", "neighbour")
    return pairs.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")
