"""Alerts for polls whose observation did not reach the topic in time, while both streams run.

The state holds polls that still wait, messages that are ahead of their polls,
and how far either stream has come. Both arrive in order of their times, so a
deadline has passed once a later message is seen, and a message is of no more
use once the polls have passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Polls and messages alike; ``at`` is when the answer came in or the message was sent.
EVENT = T.StructType([T.StructField("is_poll", T.BooleanType()), T.StructField("response_id", T.LongType()),
                      T.StructField("CityName", T.StringType()), T.StructField("at", T.TimestampType())])
STATE = T.StructType([*EVENT.fields, T.StructField("settled", T.BooleanType())])
ALERT = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("CityName", T.StringType()),
                      T.StructField("received_at", T.TimestampType()), T.StructField("deadline", T.TimestampType())])


def events(judged: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted polls (see ``judged_polls``) and tracked messages as one stream."""
    polls = judged.where("reason IS NULL").select(F.lit(True).alias("is_poll"), "response_id", "CityName", F.col("received_at").alias("at"))
    return polls.unionByName(messages.select(F.lit(False).alias("is_poll"), "response_id", F.lit(None).cast("string").alias("CityName"),
                                             F.col("sent_at").alias("at")))


def lost_polls_batch(batch: DataFrame, state: DataFrame, minutes: int = 10) -> tuple[DataFrame, DataFrame]:
    """(alerts, new state) after one more batch of events."""
    known = state.unionByName(batch.withColumn("settled", F.lit(False)))
    newest = {row["is_poll"]: row["at"] for row in known.groupBy("is_poll").agg(F.max("at").alias("at")).collect()}
    passed = F.lit(newest.get(False)).cast("timestamp")
    polls_at = F.lit(newest.get(True)).cast("timestamp")
    polls = known.where("is_poll AND response_id IS NOT NULL").groupBy("response_id").agg(
        F.first("CityName").alias("CityName"), F.min("at").alias("at"), F.bool_or("settled").alias("settled"),
    ).withColumn("deadline", F.col("at") + F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    messages = known.where("NOT is_poll AND response_id IS NOT NULL").select("response_id", F.col("at").alias("sent_at")).distinct()
    in_time = F.coalesce(F.bool_or(F.col("sent_at").between(F.col("at"), F.col("deadline"))), F.lit(False))
    judged = polls.join(messages, "response_id", "left").groupBy(*polls.columns).agg(in_time.alias("answered"))
    lost = ~F.col("answered") & ~F.col("settled") & F.coalesce(F.col("deadline") < passed, F.lit(False))
    judged = judged.withColumn("lost", lost).withColumn("settled", F.col("settled") | F.col("answered") | F.col("lost"))
    alerts = judged.where("lost").select("response_id", "CityName", F.col("at").alias("received_at"), "deadline")
    # Copies of a settled poll can still come with the same time.
    waiting = judged.where(~F.col("settled") | (F.col("at") >= polls_at)).select(F.lit(True).alias("is_poll"), "response_id", "CityName", "at", "settled")
    ahead = messages.where(polls_at.isNull() | (F.col("sent_at") >= polls_at)).select(
        F.lit(False).alias("is_poll"), "response_id", F.lit(None).cast("string").alias("CityName"), F.col("sent_at").alias("at"), F.lit(False).alias("settled"))
    marks = known.groupBy("is_poll").agg(F.max("at").alias("at")).select(
        "is_poll", F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("string").alias("CityName"), "at", F.lit(True).alias("settled"))
    return alerts, waiting.unionByName(ahead).unionByName(marks)
