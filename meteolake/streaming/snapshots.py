"""Small derived tables kept current by a stream, one snapshot per micro-batch.

Append-mode streams cannot sort or rank, so these views are maintained with
``foreachBatch``: snapshot ``n`` is built only from the newest complete
snapshot before ``n`` and the rows of batch ``n``, and written to a folder
of its own. A replayed batch therefore rebuilds the same snapshot from the
same inputs instead of merging into its own output, and readers take the
newest complete snapshot. Snapshots are never overwritten. A running stream
removes those of its own that ``KEEP`` newer ones have followed, so the folder
stays small; it leaves alone what earlier runs wrote.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteolake.sources import fs

PREFIX = "batch="
# Snapshots of a running stream that stay, for readers that opened one of them and for replayed batches (at least 2).
KEEP = 100


def _complete(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    found = []
    for name in fs.child_dirs(spark, root):
        if not name.startswith(PREFIX):
            continue
        path = os.path.join(root, name)
        if fs.exists(spark, os.path.join(path, "_SUCCESS")):
            found.append((int(name[len(PREFIX):].split("-")[0]), path))
    return sorted(found)


def newest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest complete snapshot (with a batch id below ``before``).

    Folders are tried from the newest on, so old snapshots cost nothing.
    """
    names = sorted((n for n in fs.child_dirs(spark, root) if n.startswith(PREFIX)), reverse=True)
    for name in names:
        if before is not None and int(name[len(PREFIX):].split("-")[0]) >= before:
            continue
        if fs.exists(spark, os.path.join(root, name, "_SUCCESS")):
            return os.path.join(root, name)
    return None


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one snapshot for ``batch_id`` to a new folder; it counts once complete."""
    path = os.path.join(root, f"{PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return path


def _writer(keep: int) -> Callable[[DataFrame, str, int], None]:
    """``write_snapshot`` for one run, which removes all but the last ``keep`` folders it wrote."""
    if keep < 2:
        raise ValueError("keep at least two snapshots: a replayed batch starts from the one before")
    made: deque[str] = deque()

    def write(df: DataFrame, root: str, batch_id: int) -> None:
        made.append(write_snapshot(df, root, batch_id))
        while len(made) > keep:
            fs.remove_dir(df.sparkSession, made.popleft())

    return write


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of one complete output folder per batch id (replays wrote equal copies)."""
    first = {}
    for batch_id, path in _complete(spark, root):
        first.setdefault(batch_id, path)
    if not first:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*first.values())


def read_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    path = newest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def fold(stream: DataFrame, out_root: str, state_root: str, checkpoint: str, state_schema,
         step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], trigger: dict | None = None,
         keep: int = KEEP, reuse: bool = False) -> StreamingQuery:
    """Write ``step(batch, state)``, a result and the next state, per micro-batch.

    Both are snapshots under the batch id, built only from the state of the batch
    before, so a replayed batch produces the same output again. All results stay;
    of the states this run writes, the last ``keep`` do.

    With ``reuse``, the executors keep the batch on disk until both are written.
    That pays for a stream of few columns that are costly to derive, if ``step``
    reads it several times.
    """
    write_state = _writer(keep)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = newest_snapshot(spark, state_root, before=batch_id)
        state = spark.read.schema(state_schema).parquet(previous) if previous else spark.createDataFrame([], state_schema)
        result, following = step(batch, state)
        write_state(following, state_root, batch_id)
        write_snapshot(result, out_root, batch_id)

    def write_held(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(write_held if reuse else write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def maintain(stream: DataFrame, root: str, checkpoint: str, schema,
             merge: Callable[[DataFrame, DataFrame], DataFrame],
             trigger: dict | None = None, keep: int = KEEP) -> StreamingQuery:
    """Keep a snapshot table current: ``merge(previous, batch)`` per micro-batch."""
    write = _writer(keep)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_path = newest_snapshot(spark, root, before=batch_id)
        previous = (
            spark.read.schema(schema).parquet(prev_path)
            if prev_path
            else spark.createDataFrame([], schema)
        )
        write(merge(previous, batch).select(*schema.fieldNames()), root, batch_id)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
