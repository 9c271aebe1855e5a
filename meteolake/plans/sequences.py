"""Jobs that follow each place's readings in order: changes, runs, gaps, fills.

Per-reading sequences use the chunked scans of ``operators.sequence``, so a
place holding a large share of the topic is spread over many tasks. Series
that are first reduced to one row per place and hour or day (bounded by the
time span, not by the number of readings) use plain windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import materialize
from meteolake.operators.sequence import DEFAULT_TARGET, carry_forward, previous_rows, with_chunks
from meteolake.plans.common import city_readings, clean, job, usable
from meteolake.plans.stats import daily_summary

# Reading order within a place.
ORDER = ["CreationTime", "partition", "offset"]
# Hours of a gap that are filled in one piece.
HOURS_TOGETHER = 10_000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """City readings written once to the checkpoint folder.

    Sequence jobs read their input several times (chunk sizing, the scan,
    the carry table); reading the written columns is cheaper than decoding
    the topic again each time.
    """
    cols = ["partition", "offset", "location_id", "Temperature", "Humidity", "RainIntensity", "CreationTime"]
    return materialize(city_readings(spark, data_dir).select(*cols))


def _minutes_between(later: str | F.Column, earlier: str | F.Column) -> F.Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60e6)


def consecutive_change(readings: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Temperature change and minutes since each reading's predecessor at its place."""
    prev = previous_rows(readings, "location_id", ORDER, ["partition", "offset", "Temperature", "CreationTime"],
                         1, target)
    return prev.select(
        "partition", "offset", "location_id",
        F.col("_prev1.partition").alias("prev_partition"),
        F.col("_prev1.offset").alias("prev_offset"),
        (F.col("Temperature") - F.col("_prev1.Temperature")).alias("temp_delta"),
        _minutes_between("CreationTime", "_prev1.CreationTime").alias("minutes_since_prev"),
    )


@job
def consecutive_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading: change in temperature and time since the place's previous reading."""
    return consecutive_change(_readings(spark, data_dir))


def rolling_mean(readings: DataFrame, size: int = 5, target: int = DEFAULT_TARGET) -> DataFrame:
    """Mean temperature of each reading and the ``size - 1`` readings before it."""
    staged = readings.withColumn("_t", clean("Temperature"))
    prev = previous_rows(staged, "location_id", ORDER, ["_t"], size - 1, target)
    frame = F.array(F.col("_t"), *[F.col(f"_prev{k}._t") for k in range(1, size)])
    values = F.filter(frame, lambda x: x.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    used = F.size(values)
    return prev.select(
        "partition", "offset", "location_id", "CreationTime",
        F.when(used > 0, total / used).alias("temp_mean5"),
        used.cast("int").alias("used"),
    )


@job
def rolling_mean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed temperature: mean of each reading and the four before it."""
    return rolling_mean(_readings(spark, data_dir))


def rapid_changes(readings: DataFrame, degrees: float = 5.0, within_minutes: float = 60.0,
                  target: int = DEFAULT_TARGET) -> DataFrame:
    """Readings whose temperature moved ``degrees`` or more since the previous usable one."""
    values = readings.where(usable("Temperature"))
    prev = previous_rows(values, "location_id", ORDER, ["Temperature", "CreationTime"], 1, target)
    delta = F.col("Temperature") - F.col("_prev1.Temperature")
    hit = (
        F.col("_prev1").isNotNull()
        & (_minutes_between("CreationTime", "_prev1.CreationTime") <= within_minutes)
        & (F.abs(delta) >= degrees)
    )
    return prev.where(hit).select(
        "partition", "offset", "location_id", "CreationTime", "Temperature",
        F.col("_prev1.Temperature").alias("prev_temperature"), delta.alias("delta"),
    )


@job
def rapid_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature moves of five degrees or more within an hour of the previous usable reading."""
    return rapid_changes(_readings(spark, data_dir))


def episodes(readings: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Maximal runs of consecutive readings reporting rain, per place."""
    wet = usable("RainIntensity") & (F.col("RainIntensity") > 0)
    staged = with_chunks(readings.withColumn("_wet", wet), "location_id", "CreationTime", target)
    prev = previous_rows(staged, "location_id", ORDER, ["_wet"], 1, target)
    start = F.col("_wet") & (F.col("_prev1").isNull() | ~F.col("_prev1._wet"))
    staged = prev.withColumn("_start", F.when(start, F.struct("partition", "offset", "CreationTime")))
    marked = carry_forward(staged.drop("_prev1"), "location_id", ORDER, F.col("_start"), target)
    return (
        marked.where("_wet")
        .groupBy("location_id", "_last")
        .agg(
            F.max("CreationTime").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
            F.max("RainIntensity").alias("rain_max"),
            F.sum("RainIntensity").alias("rain_total"),
        )
        .select(
            "location_id",
            F.col("_last.partition").alias("first_partition"),
            F.col("_last.offset").alias("first_offset"),
            F.col("_last.CreationTime").alias("start_time"),
            "end_time", "readings", "rain_max", "rain_total",
        )
    )


@job
def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain episodes per place: runs of consecutive wet readings."""
    return episodes(_readings(spark, data_dir))


def sessions(readings: DataFrame, pause_minutes: float = 15.0, target: int = DEFAULT_TARGET) -> DataFrame:
    """Periods of continuous reporting, split where readings pause longer than ``pause_minutes``."""
    chunked = with_chunks(readings, "location_id", "CreationTime", target)
    prev = previous_rows(chunked, "location_id", ORDER, ["CreationTime"], 1, target)
    brk = F.col("_prev1").isNull() | (_minutes_between("CreationTime", "_prev1.CreationTime") > pause_minutes)
    staged = prev.withColumn("_start", F.when(brk, F.col("CreationTime"))).drop("_prev1")
    marked = carry_forward(staged, "location_id", ORDER, F.col("_start"), target)
    return marked.groupBy("location_id", F.col("_last").alias("session_start")).agg(
        F.max("CreationTime").alias("session_end"), F.count(F.lit(1)).alias("readings")
    )


@job
def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of continuous reporting per place."""
    return sessions(_readings(spark, data_dir))


def gaps(readings: DataFrame, gap_minutes: float = 15.0, target: int = DEFAULT_TARGET) -> DataFrame:
    """Pauses longer than ``gap_minutes`` between consecutive distinct reading minutes."""
    minutes = materialize(readings.select("location_id", F.date_trunc("minute", "CreationTime").alias("minute")).distinct())
    prev = previous_rows(minutes, "location_id", ["minute"], ["minute"], 1, target)
    span = _minutes_between("minute", "_prev1.minute")
    return prev.where(F.col("_prev1").isNotNull() & (span > gap_minutes)).select(
        "location_id",
        F.col("_prev1.minute").alias("gap_start"),
        F.col("minute").alias("gap_end"),
        span.cast("long").alias("gap_minutes"),
    )


@job
def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages: more than fifteen minutes between a place's readings."""
    return gaps(_readings(spark, data_dir))


def hourly_filled(readings: DataFrame) -> DataFrame:
    """A gap-free hourly series per place carrying the last reading forward.

    Readings are first reduced to the last one of each (place, hour). Each of
    these rows then yields its own hour and those up to the next one. A long
    gap is cut into pieces that are spread over the tasks, so a single
    reading with a time far ahead neither fails nor fills one task.
    """
    hour = F.date_trunc("hour", "CreationTime")
    last = F.max_by(
        F.struct("Temperature", "Humidity", F.col("CreationTime").alias("source_time")),
        F.struct(*ORDER),
    )
    per_hour = readings.groupBy("location_id", hour.alias("hour")).agg(last.alias("_r"))
    following = F.lead("hour").over(Window.partitionBy("location_id").orderBy("hour"))
    hours = F.coalesce(((F.unix_seconds(following) - F.unix_seconds("hour")) / 3600).cast("long"), F.lit(1))
    pieces = per_hour.withColumn("_hours", hours).withColumn(
        "_from", F.explode(F.sequence(F.lit(0), F.col("_hours") - 1, F.lit(HOURS_TOGETHER))))
    last_hour = F.least(F.col("_from") + HOURS_TOGETHER, "_hours") - 1
    grid = pieces.repartition("location_id", "hour", "_from").withColumn("_n", F.explode(F.sequence("_from", last_hour)))
    return grid.select(
        "location_id", F.timestamp_seconds(F.unix_seconds("hour") + F.col("_n") * 3600).alias("hour"),
        "_r.source_time", "_r.Temperature", "_r.Humidity", (F.col("_n") > 0).alias("filled"),
    )


@job
def hourly_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series per place, carrying the last known reading into empty hours."""
    return hourly_filled(city_readings(spark, data_dir))


def heat_waves(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates whose maximum reached ``threshold``."""
    hot = daily.where(F.col("temp_max") >= threshold).select("location_id", "day", "temp_max")
    rn = F.row_number().over(Window.partitionBy("location_id").orderBy("day"))
    islands = hot.withColumn("_grp", F.date_sub("day", rn))
    return (
        islands.groupBy("location_id", "_grp")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("temp_max").alias("peak"),
        )
        .where(F.col("days") >= min_days)
        .drop("_grp")
    )


@job
def heat_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves per place: three or more consecutive days reaching 30 degrees."""
    return heat_waves(daily_summary(city_readings(spark, data_dir)))
