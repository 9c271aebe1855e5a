"""Jobs that put places and networks side by side: daily maps, calibration, one hourly dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import lookup_join, write_table
from meteolake.operators.neighbours import nearest, on_unit_sphere
from meteolake.operators.registry import resolve
from meteolake.plans.common import city_readings, clean, job, usable
from meteolake.plans.stats import daily_summary
from meteolake.sources import tables

#: Grid of the temperature map, in degrees.
GRID = 5
#: For each place that a grid point needs on a day, so many are looked up for all days.
SPARE = 2
#: Seconds within which a reading of the main feed can serve as reference.
NEAR = 1800
#: Pairs that a place needs for an offset of its own.
LEAST_PAIRS = 10


def spot() -> Column:
    """A place as its id and position, which tells registrations apart that share an id."""
    return F.struct("location_id", "latitude", "longitude")


def temperature_map(daily: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """Temperatures at regular grid points, from the ``k`` places nearest to each point that have a mean on the day.

    ``daily`` has location_id, day and temp_avg, ``places`` location_id, latitude
    and longitude. Nearer places weigh more, by the inverse square of their distance.

    Places lie where they are on every day, so the places around a point are
    searched once for all days. Where too few of them have a mean on a day, the
    point is searched again among the places of that day.
    """
    spark = daily.sparkSession
    located = places.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select("location_id", "latitude", "longitude")
    rows = write_table(lookup_join(daily.where("temp_avg IS NOT NULL").select("location_id", "day", "temp_avg"), located,
                                   "location_id", "inner"), "daily")
    grid = spark.createDataFrame([(lat, lon, 1000 * lat + lon) for lat in range(GRID - 90, 90, GRID) for lon in range(-180, 180, GRID)],
                                 "latitude int, longitude int, location_id long")
    common = nearest(on_unit_sphere(grid), on_unit_sphere(rows.select(spot().alias("location_id"), "latitude", "longitude").distinct()), SPARE * k)
    order = Window.partitionBy("day", "location_id").orderBy("metres", "neighbour")
    present = rows.select("day", spot().alias("neighbour")).join(F.broadcast(common), "neighbour").withColumn("_n", F.row_number().over(order))
    shared = write_table(present.where(F.col("_n") <= k).select("day", "location_id", "neighbour.location_id", "distance")
                         .toDF("day", "location_id", "neighbour", "distance"), "shared")
    full = shared.groupBy("day", "location_id").count().where(F.col("count") == k)
    asking = write_table(on_unit_sphere(rows.select("day").distinct().join(F.broadcast(grid)), "day").join(full, ["day", "location_id"], "left_anti"), "grid")
    alone = nearest(asking, on_unit_sphere(rows.join(asking.select("day").distinct(), "day", "left_semi"), "day"), k, ["day"])
    near = shared.join(full, ["day", "location_id"], "left_semi").unionByName(alone.select(*shared.columns))
    means = rows.select("day", F.col("location_id").alias("neighbour"), "temp_avg")
    weight = 1 / F.pow(F.greatest(F.col("distance") / 1000, F.lit(1.0)), 2)
    return near.join(means, ["day", "neighbour"]).groupBy("day", "location_id").agg(
        (F.sum(F.col("temp_avg") * weight) / F.sum(weight)).alias("temperature"), (F.min("distance") / 1000).alias("nearest_km"),
    ).join(F.broadcast(grid), "location_id").select("day", "latitude", "longitude", "temperature", "nearest_km")


@job
def daily_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A temperature map for every day."""
    return temperature_map(daily_summary(city_readings(spark, data_dir)), tables.locations(spark, data_dir))


def references(times: DataFrame, feed: DataFrame) -> DataFrame:
    """The mean feed temperature nearest to each of ``times`` (location_id, CreationTime), at most NEAR seconds away.

    The feed is summed per place and moment first. Moments meet under stretches
    of time as long as the limit, of which three can hold the nearest one.
    """
    second = F.unix_micros("CreationTime") / 1_000_000
    moments = feed.where(usable("Temperature")).groupBy("location_id", second.alias("then")).agg(
        F.sum("Temperature").alias("sum"), F.count("*").alias("n")).withColumn("stretch", F.floor(F.col("then") / NEAR))
    asking = times.distinct().withColumn("now", second).withColumn(
        "stretch", F.explode(F.array(*(F.floor(F.col("now") / NEAR) + step for step in (-1, 0, 1)))))
    apart = F.abs(F.col("then") - F.col("now"))
    return (asking.join(moments, ["location_id", "stretch"]).withColumn("apart", apart).where(F.col("apart") <= NEAR)
            .groupBy("location_id", "CreationTime", "apart").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
            .groupBy("location_id", "CreationTime").agg(F.min_by(F.col("sum") / F.col("n"), "apart").alias("reference")))


def calibrated(stations: DataFrame, feed: DataFrame) -> DataFrame:
    """Station readings brought to the level of the feed by each place's mean difference.

    ``stations`` has reading_id, location_id, CreationTime and Temperature, ``feed``
    the last three. Places with fewer than LEAST_PAIRS comparable readings take
    the mean difference of all places.
    """
    stations = write_table(stations.select("reading_id", "location_id", "CreationTime", "Temperature"), "stations")
    found = write_table(stations.join(references(stations.select("location_id", "CreationTime"), feed),
                                      ["location_id", "CreationTime"], "left"), "referenced")
    difference = F.when(usable("Temperature"), F.col("Temperature") - F.col("reference"))
    offsets = found.groupBy("location_id").agg(F.sum(difference).alias("sum"), F.count(difference).alias("n"))
    overall = offsets.agg(F.try_divide(F.sum("sum"), F.sum("n"))).first()[0]
    own = offsets.select("location_id", F.when(F.col("n") >= LEAST_PAIRS, F.col("sum") / F.col("n"))
                         .otherwise(F.lit(overall).cast("double")).alias("temp_offset"))
    return lookup_join(found, own, "location_id").withColumn("corrected", F.col("Temperature") - F.col("temp_offset"))


def calibrated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All placed readings of the second network, calibrated and stored."""
    history = tables.read_table(spark, data_dir, "station_history", "reading_id", "CityName", "CreationTime", "Temperature")
    placed = resolve(history.where("CreationTime IS NOT NULL"), tables.locations(spark, data_dir), how="inner")
    return write_table(calibrated(placed, city_readings(spark, data_dir)), "calibrated")


@job
def calibrate_station_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second network's temperatures at the level of the main feed."""
    return calibrated_stations(spark, data_dir).select("reading_id", "location_id", "reference", "temp_offset", "corrected")


def hourly_dataset(feed: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """Each place's temperature at every hour from ``start`` to before ``end``, and its source.

    ``feed`` and ``stations`` have location_id, hour and temperature. Hours that
    neither has lie on the straight line between the known ones around them, and
    are NULL before the first and after the last of these.
    """
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    known = feed.withColumn("source", F.lit("feed")).unionByName(stations.withColumn("source", F.lit("station"))).where(
        (F.col("hour") >= first) & (F.col("hour") < last) & F.col("temperature").isNotNull())
    known = known.groupBy("location_id", "hour").agg(F.min_by(F.struct("temperature", "source"), "source").alias("own"))  # the feed comes first
    known = write_table(known.select("location_id", "hour", "own.*"), "known-hours")
    following = F.lead(F.struct("hour", "temperature")).over(Window.partitionBy("location_id").orderBy("hour"))
    hours = F.coalesce((F.unix_seconds("next.hour") - F.unix_seconds("hour")) / 3600, F.lit(1)).cast("int")
    line = known.withColumn("next", following).withColumn("hours", hours).withColumn("n", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)))
    between = F.col("temperature") + (F.col("next.temperature") - F.col("temperature")) * F.col("n") / F.col("hours")
    filled = line.select("location_id", F.timestamp_seconds(F.unix_seconds("hour") + 3600 * F.col("n")).alias("hour"),
                         F.when(F.col("n") == 0, F.col("temperature")).otherwise(between).alias("temperature"),
                         F.when(F.col("n") == 0, F.col("source")).otherwise("interpolated").alias("source"))
    spans = known.groupBy("location_id").agg(F.min("hour").alias("from"), F.max("hour").alias("to"))
    hour = F.expr("INTERVAL 1 HOUR")
    outside = [spans.where(there).select("location_id", F.explode(F.sequence(a, b, hour)).alias("hour")).select(
        "*", F.lit(None).cast("double").alias("temperature"), F.lit(None).cast("string").alias("source")) for there, a, b in (
        (F.col("from") > first, first, F.col("from") - hour), (F.col("to") < last - hour, F.col("to") + hour, last - hour))]
    return reduce(DataFrame.unionByName, [filled, *outside])


@job
def build_hourly_dataset(spark: SparkSession, data_dir: str, start: str = "2026-03-01 00:00",
                         end: str = "2026-05-01 00:00") -> DataFrame:
    """One gap-free hourly temperature table from both networks; both times are whole hours."""
    hour = F.date_trunc("hour", "CreationTime").alias("hour")
    feed = city_readings(spark, data_dir).groupBy("location_id", hour).agg(F.avg(clean("Temperature")).alias("temperature"))
    stations = calibrated_stations(spark, data_dir).groupBy("location_id", hour).agg(F.avg(clean("corrected")).alias("temperature"))
    return write_table(hourly_dataset(feed, stations, start, end), "hourly")
