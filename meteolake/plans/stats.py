"""Statistics over city readings: per place, per time bucket, per country.

Every job is a ``groupBy`` with partial aggregation, so each task combines
its own rows before the shuffle and a place holding a large share of the
readings sends one partial row per task. Lookup sides (registry, small
per-group statistics) are joined with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.order import newest
from meteolake.operators import registry
from meteolake.operators.joins import lookup_join, write_table
from meteolake.operators.neighbours import nearest_places
from meteolake.operators.responses import collect_observations
from meteolake.operators.views import latest_per_key
from meteolake.plans.common import city_readings, clean, job, usable
from meteolake.sources import tables


def _T():
    return clean("Temperature")


def _H():
    return clean("Humidity")


def _R():
    return clean("RainIntensity")


def _WS():
    return clean("WindSpeed")


def _count() -> F.Column:
    return F.count(F.lit(1))


@job
def hourly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and UTC hour: reading count and temperature, humidity, wind, rain figures."""
    readings = city_readings(spark, data_dir)
    return readings.groupBy("location_id", F.date_trunc("hour", "CreationTime").alias("window_start")).agg(
        _count().alias("readings"),
        F.avg(_T()).alias("temp_avg"),
        F.min(_T()).alias("temp_min"),
        F.max(_T()).alias("temp_max"),
        F.avg(_H()).alias("humidity_avg"),
        F.max(_WS()).alias("wind_speed_max"),
        F.sum(_R()).alias("rain_total"),
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per place and UTC date: count, first and last time, extremes and means."""
    return readings.groupBy("location_id", F.to_date("CreationTime").alias("day")).agg(
        _count().alias("readings"),
        F.min("CreationTime").alias("first_time"),
        F.max("CreationTime").alias("last_time"),
        F.min(_T()).alias("temp_min"),
        F.max(_T()).alias("temp_max"),
        F.avg(_T()).alias("temp_avg"),
        F.avg(_H()).alias("humidity_avg"),
        F.max(_WS()).alias("wind_speed_max"),
        F.sum(_R()).alias("rain_total"),
    )


@job
def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary per place."""
    return daily_summary(city_readings(spark, data_dir))


def summary_versions(readings: DataFrame) -> DataFrame:
    """Each place's daily mean temperature as it was known at the end of every day on which readings arrived.

    Readings are summed per place, day and day of arrival; running totals
    over the arrival days, few per place and day, give the versions.
    """
    arrived = readings.groupBy("location_id", F.to_date("CreationTime").alias("day"),
                               F.to_date("timestamp").alias("known_on")).agg(
        _count().alias("added"), F.sum(_T()).alias("_sum"), F.count(_T()).alias("_n"))
    so_far = (Window.partitionBy("location_id", "day").orderBy("known_on")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return arrived.select("location_id", "day", "known_on", "added", F.sum("added").over(so_far).alias("readings"),
                          F.try_divide(F.sum("_sum").over(so_far), F.sum("_n").over(so_far)).alias("temp_avg"))


@job
def daily_summary_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each place's daily mean temperature, so that a past report can be reproduced."""
    return summary_versions(city_readings(spark, data_dir, with_time=True))


def against_neighbours(daily: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """Daily means (location_id, day, temp_avg) beside the mean of the ``k`` nearest places on the same day.

    ``places`` has location_id, latitude and longitude. Rows without a mean or
    a position are left out, and such places are nobody's neighbours.
    """
    located = places.where(usable("latitude") & usable("longitude")).select("location_id", "latitude", "longitude")
    daily = write_table(lookup_join(daily.where("temp_avg IS NOT NULL").select("location_id", "day", "temp_avg"), located,
                                    "location_id", "inner"), "daily")
    near = nearest_places(daily.select("location_id", "latitude", "longitude").distinct(), k)
    theirs = lookup_join(daily.select(F.col("location_id").alias("neighbour"), "day", "temp_avg"),
                         near.select("neighbour", "location_id"), "neighbour", "inner")
    around = theirs.groupBy("location_id", "day").agg(
        _count().cast("int").alias("neighbours"), F.avg("temp_avg").alias("neighbour_avg"))
    return daily.join(around, ["location_id", "day"], "left").select(
        "location_id", "day", "temp_avg", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_avg")


@job
def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's daily mean temperature beside that of its five nearest places."""
    return against_neighbours(daily_summary(city_readings(spark, data_dir)), tables.locations(spark, data_dir))


@job
def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour windows starting every whole hour, per place."""
    readings = city_readings(spark, data_dir)
    w = F.window("CreationTime", "3 hours", "1 hour")
    return (
        readings.groupBy("location_id", w.alias("w"))
        .agg(
            _count().alias("readings"),
            F.avg(_T()).alias("temp_avg"),
            F.avg(_H()).alias("humidity_avg"),
            F.sum(_R()).alias("rain_total"),
        )
        .select(
            "location_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "temp_avg",
            "humidity_avg",
            "rain_total",
        )
    )


@job
def city_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the day's 1440 minutes in which each place has a reading."""
    readings = city_readings(spark, data_dir)
    minute = F.date_trunc("minute", "CreationTime")
    # Two-level aggregation: distinct minutes first, then per day, so no
    # task ever holds a whole place-day's readings.
    per_minute = readings.groupBy(
        "location_id", F.to_date("CreationTime").alias("day"), minute.alias("minute")
    ).agg(_count().alias("n"))
    return (
        per_minute.groupBy("location_id", "day")
        .agg(_count().alias("minutes"), F.sum("n").alias("readings"))
        .withColumn("coverage", F.col("minutes") / F.lit(1440.0))
    )


@job
def daily_temperature_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten warmest places by mean temperature, dense-ranked.

    Equal means can differ in the last digits, which depend on the order of
    the readings, so ranks compare nine decimals.
    """
    daily = daily_summary(city_readings(spark, data_dir)).where(F.col("temp_avg").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("day").orderBy(F.round("temp_avg", 9).desc()))
    return (
        daily.select("day", "location_id", "temp_avg", rank.cast("int").alias("rank"))
        .where(F.col("rank") <= 10)
        .select("day", "rank", "location_id", "temp_avg")
    )


@job
def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per wind sector (16 points, 0 = north) and speed class, per place."""
    readings = city_readings(spark, data_dir).where(usable("WindDirection") & usable("WindSpeed"))
    d = F.pmod(F.col("WindDirection"), F.lit(360.0))
    sector = F.pmod(F.floor((d + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    speed = F.col("WindSpeed")
    speed_class = (
        F.when(speed < 2, 0).when(speed < 5, 1).when(speed < 10, 2).otherwise(3).cast("int")
    )
    return readings.groupBy("location_id", sector.alias("sector"), speed_class.alias("speed_class")).agg(
        _count().alias("readings")
    )


@job
def country_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures per country of the resolved place (NULL country is a group)."""
    readings = city_readings(spark, data_dir)
    return readings.groupBy("country_code", F.to_date("CreationTime").alias("day")).agg(
        F.count_distinct("location_id").alias("places"),
        _count().alias("readings"),
        F.avg(_T()).alias("temp_avg"),
        F.sum(_R()).alias("rain_total"),
    )


@job
def rollup_month_country_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and mean temperature per place, with country, month and grand totals."""
    readings = city_readings(spark, data_dir).withColumn(
        "month", F.trunc(F.to_date("CreationTime"), "month")
    )
    rolled = readings.rollup("month", "country_code", "location_id").agg(
        _count().alias("readings"),
        F.avg(_T()).alias("temp_avg"),
        F.grouping("month").alias("g_month"),
        F.grouping("country_code").alias("g_country"),
        F.grouping("location_id").alias("g_loc"),
    )
    level = (F.lit(3) - F.col("g_month") - F.col("g_country") - F.col("g_loc")).cast("int")
    return rolled.select(
        level.alias("level"), "month", "country_code", "location_id", "readings", "temp_avg"
    )


@job
def temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per place."""
    pairs = city_readings(spark, data_dir).where(usable("Temperature") & usable("Humidity"))
    agg = pairs.groupBy("location_id").agg(
        _count().alias("n"),
        F.corr("Temperature", "Humidity").alias("_r"),
        F.var_pop("Temperature").alias("_vt"),
        F.var_pop("Humidity").alias("_vh"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vt") > 0) & (F.col("_vh") > 0)
    return agg.select("location_id", "n", F.when(defined, F.col("_r")).alias("r"))


@job
def approx_distinct_places_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct places per day (HyperLogLog++, 1% standard error)."""
    readings = city_readings(spark, data_dir)
    return readings.groupBy(F.to_date("CreationTime").alias("day")).agg(
        F.approx_count_distinct("location_id", 0.01).alias("places_approx"),
        _count().alias("readings"),
    )


@job
def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per place.

    The quantile sketch is mergeable, so it is built per task and combined;
    accuracy 10000 bounds the rank error by n/10000.
    """
    values = city_readings(spark, data_dir).where(usable("Temperature"))
    q = F.percentile_approx("Temperature", [0.1, 0.5, 0.9], 10000)
    return values.groupBy("location_id").agg(_count().alias("n"), q.alias("q")).select(
        "location_id", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q90"),
    )


@job
def heavy_hitter_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places producing at least one percent of all readings.

    Counting is one partially aggregated pass over the readings; the total
    comes from the written per-place counts as a single number, and places
    at or above 0.95% of it are kept (so every place at 1% is, and none
    under 0.9% is).
    """
    counts = write_table(
        city_readings(spark, data_dir).groupBy("location_id").agg(_count().alias("readings_approx")),
        "place-counts",
    )
    total = counts.agg(F.sum("readings_approx")).first()[0] or 0
    return counts.where(F.col("readings_approx") >= F.lit(0.0095 * total)).select("location_id", "readings_approx")


@job
def city_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10th, 50th, 90th temperature percentiles per place (linear interpolation).

    Spark's exact percentile keeps a count per distinct value, so memory
    follows the number of distinct temperatures, not of readings.
    """
    values = city_readings(spark, data_dir).where(usable("Temperature"))
    p = F.percentile("Temperature", [0.1, 0.5, 0.9])
    return values.groupBy("location_id").agg(_count().alias("n"), p.alias("p")).select(
        "location_id", "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
        F.col("p")[2].alias("p90"),
    )


@job
def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per one-degree temperature bin per place."""
    values = city_readings(spark, data_dir).where(usable("Temperature"))
    return values.groupBy("location_id", F.floor("Temperature").cast("int").alias("bin")).agg(
        _count().alias("readings")
    )


@job
def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and humidity per place and UTC hour of day."""
    readings = city_readings(spark, data_dir)
    return readings.groupBy("location_id", F.hour("CreationTime").alias("hour")).agg(
        _count().alias("readings"), F.avg(_T()).alias("temp_avg"), F.avg(_H()).alias("humidity_avg")
    )


@job
def temperature_trend_per_city(spark: SparkSession, data_dir: str, origin: str = "2026-03-01") -> DataFrame:
    """Least-squares temperature trend per place in degrees per day."""
    values = city_readings(spark, data_dir).where(usable("Temperature"))
    x = (F.unix_micros("CreationTime") - F.unix_micros(F.lit(origin).cast("timestamp"))) / F.lit(86400e6)
    pairs = values.select("location_id", x.alias("x"), F.col("Temperature").alias("y"))
    agg = pairs.groupBy("location_id").agg(
        _count().alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        "location_id", "n", slope.alias("slope_per_day"),
        F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


@job
def anomaly_readings_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their place's mean at that hour."""
    values = city_readings(spark, data_dir).where(usable("Temperature")).select(
        "partition", "offset", "location_id", F.hour("CreationTime").alias("hour"), "Temperature"
    )
    groups = (
        values.groupBy("location_id", "hour")
        .agg(_count().alias("_n"), F.avg("Temperature").alias("_m"), F.stddev_pop("Temperature").alias("_s"))
        .where((F.col("_n") >= 10) & (F.col("_s") > 0))
    )
    joined = lookup_join(values, groups, ["location_id", "hour"], "inner", derived=True)
    z = (F.col("Temperature") - F.col("_m")) / F.col("_s")
    return joined.select("partition", "offset", "location_id", "hour", "Temperature", z.alias("z")).where(
        F.abs("z") > 4
    )


@job
def cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: distinct places reporting and readings."""
    readings = city_readings(spark, data_dir)
    return readings.groupBy(F.date_trunc("minute", "CreationTime").alias("minute")).agg(
        F.count_distinct("location_id").alias("places"), _count().alias("readings")
    )


@job
def daily_close_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's last observation of every UTC day."""
    readings = city_readings(spark, data_dir).withColumn("day", F.to_date("CreationTime"))
    order = newest(others=["Temperature", "Humidity", "RainIntensity", "WindSpeed", "WindDirection"])
    first = latest_per_key(readings.withColumn("_k", F.struct("location_id", "day")), "_k", order)
    return first.select(
        "location_id", "day", "CreationTime", "Temperature", "Humidity", "RainIntensity",
        "WindSpeed", "WindDirection",
    )


@job
def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings reach the topic after their stated time, per place."""
    readings = city_readings(spark, data_dir, with_time=True)
    lateness = (F.unix_micros("timestamp") - F.unix_micros("CreationTime")) / F.lit(1e6)
    return readings.select("location_id", lateness.alias("lateness")).groupBy("location_id").agg(
        _count().alias("readings"),
        F.count_if(F.col("lateness") > 600).alias("late"),
        F.count_if(F.col("lateness") < 0).alias("early"),
        F.max("lateness").alias("max_lateness_s"),
        F.min("lateness").alias("min_lateness_s"),
    )


@job
def stale_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active places whose newest reading is more than an hour behind the newest overall."""
    places = registry.registry_current(tables.locations(spark, data_dir)).where("active").select(
        "location", "location_id"
    )
    last = write_table(
        city_readings(spark, data_dir).groupBy(F.col("term").alias("location")).agg(
            F.max("CreationTime").alias("last_reading")
        ),
        "last-per-term",
    )
    # The newest reading overall: one number from the per-term table.
    as_of = last.agg(F.max("last_reading")).first()[0]
    joined = places.join(last, "location", "left").withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    behind = (F.unix_micros("_as_of") - F.unix_micros("last_reading")) / F.lit(60e6)
    return joined.select(
        "location", "location_id", "last_reading", behind.alias("minutes_behind"),
        (F.col("last_reading").isNull() | (behind > 60)).alias("stale"),
    )


@job
def reconcile_responses_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and minute where they differ: valid polls collected vs readings on the topic."""
    polls = collect_observations(tables.responses(spark, data_dir), tables.locations(spark, data_dir))
    polls = polls.groupBy("location_id", F.col("CreationTime").alias("minute")).agg(_count().alias("polls"))
    readings = city_readings(spark, data_dir).groupBy(
        "location_id", F.date_trunc("minute", "CreationTime").alias("minute")
    ).agg(_count().alias("readings"))
    both = polls.join(readings, ["location_id", "minute"], "full_outer").select(
        "location_id", "minute",
        F.coalesce("polls", F.lit(0)).alias("polls"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
    )
    return both.where(F.col("polls") != F.col("readings"))


def sigma_clip(values: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Iterative sigma clipping of ``value`` per ``location_id``.

    Each round computes, per place still clipping, the mean and population
    standard deviation of the values kept so far and drops values farther
    than ``sigmas`` deviations; a place stops after a round that drops
    nothing. The kept set is the values within every earlier round's bound,
    so the state per place is just the list of round statistics: each round
    is one partially aggregated pass over the values joined with a small
    per-place state table, and only a count of places still clipping
    reaches the driver.
    """
    def stats(df: DataFrame) -> DataFrame:
        return df.groupBy("location_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev_pop("value").alias("s")
        )

    first = stats(values)
    state = write_table(first.select(
        "location_id",
        F.col("n").alias("total"),
        F.col("n").alias("n_last"),
        F.array(F.struct("m", "s")).alias("bounds"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("done"),
        F.col("m").alias("mean"),
        F.col("s").alias("std"),
    ), "clip-state")
    while state.where("NOT done").limit(1).count():
        active = state.where("NOT done").select("location_id", "bounds")
        joined = lookup_join(values, active, "location_id", "inner")
        inside = F.forall("bounds", lambda b: F.abs(F.col("value") - b["m"]) <= F.lit(sigmas) * b["s"])
        kept = stats(joined.where(inside))
        step = state.join(kept.withColumnRenamed("n", "k"), "location_id", "left")
        same = F.coalesce(F.col("k") == F.col("n_last"), F.lit(False))
        running = ~F.col("done") & F.col("k").isNotNull()
        state = write_table(step.select(
            "location_id", "total",
            F.when(running, F.col("k")).otherwise(F.col("n_last")).alias("n_last"),
            F.when(running & ~same, F.concat("bounds", F.array(F.struct("m", "s")))).otherwise(F.col("bounds"))
            .alias("bounds"),
            (F.col("rounds") + F.when(running & ~same, 1).otherwise(0)).alias("rounds"),
            (F.col("done") | same | F.col("k").isNull()).alias("done"),
            F.when(running, F.col("m")).otherwise(F.col("mean")).alias("mean"),
            F.when(running, F.col("s")).otherwise(F.col("std")).alias("std"),
        ), "clip-state")
    return state.select(
        "location_id", "mean", "std", F.col("n_last").alias("kept"),
        (F.col("total") - F.col("n_last")).alias("removed"), F.col("rounds").cast("int").alias("rounds"),
    )


@job
def sigma_clipped_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust mean temperature per place: clip beyond three standard deviations until stable."""
    values = city_readings(spark, data_dir).where(usable("Temperature")).select(
        "location_id", F.col("Temperature").alias("value")
    )
    return sigma_clip(write_table(values, "clip-values"))
