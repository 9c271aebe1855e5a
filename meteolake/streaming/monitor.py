"""The whole weather monitor: landed polls become messages, stored history and the newest rows.

Two stages run one after the other, each a set of streaming queries with
checkpoints of their own under one root folder:

1. Landed responses are judged. Valid polls are published to the topic folder,
   the others written to ``rejects`` with their reason. The ids of published
   polls are the query's state, so a poll that is landed again is not
   published again.
2. The topic is streamed into the history folder, from which the newest rows are served.

Each stage reads only what the commit log of the stage before lists. A stop at any
point thus loses and doubles nothing: the next run goes on from the checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.encode import message_value, unkeyed
from meteolake.operators.responses import judged_polls
from meteolake.sources import fs
from meteolake.sources.topic import files
from meteolake.streaming.ingest import await_all, start_ingest
from meteolake.streaming.jobs import start_file_sink


def start_publishing(responses: DataFrame, locations: DataFrame, root: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish each valid poll of a stream of landed responses once; write the others to ``rejects``."""
    spark = responses.sparkSession
    judged = judged_polls(responses, locations)
    accepted = judged.where("reason IS NULL").dropDuplicates(["response_id"])
    rejected = judged.where("reason IS NOT NULL").dropDuplicates(["response_id"])
    return [start_file_sink(spark, accepted.select(unkeyed().alias("key"), message_value().alias("value")),
                            os.path.join(root, "topic"), os.path.join(root, "checkpoints", "publish"), trigger=trigger),
            start_file_sink(spark, rejected.select("response_id", "location", "reason"),
                            os.path.join(root, "rejects"), os.path.join(root, "checkpoints", "rejects"), trigger=trigger)]


def store_topic(spark: SparkSession, root: str) -> None:
    """Append what was published since the last run to the history folder."""
    topic, stored = os.path.join(root, "topic"), os.path.join(root, "history")
    for folder in (topic, stored):  # before the first valid poll there is neither
        fs.make_dir(spark, folder)
    finish(start_ingest(spark, files(topic, spread=True), stored, os.path.join(root, "checkpoints", "ingest"),
                        available_now=True, console=False))


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have caught up; raise the first error."""
    errors = await_all(queries)
    if errors:
        raise errors[0]


def run_once(responses: DataFrame, locations: DataFrame, root: str) -> str:
    """Take all new polls from landing to the history folder, whose path is returned, then stop."""
    finish(start_publishing(responses, locations, root))
    store_topic(responses.sparkSession, root)
    return os.path.join(root, "history")

