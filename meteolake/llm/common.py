"""Helpers of the corpus operators: intermediate tables, prefix sums, batches of text."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.config import scratch_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """One landed table, with only the named columns."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared checkpoint folder.

    Later passes read the table, so they neither repeat the work nor depend
    on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_prefix_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                    value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same keys.

    Rows are ordered by bucket, then by ``order``. Buckets are summed first
    and each is scanned on its own, so a key with most of the rows is still
    spread over many tasks. Keys and bucket must not be NULL.
    """
    parts = [*keys, bucket]
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*parts).agg(F.sum(value).alias("_n")).select(
        *parts, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_upto", F.sum(value).over(inside))
            .join(offsets, parts)
            .withColumn(name, F.col("_offset") + F.col("_upto") - F.col(value))
            .drop("_upto", "_offset"))


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written with a number for each row (``_row``), which stays the same in every later pass."""
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` documents whose ``_row`` is in ``kept``, without that number."""
    return docs.join(kept.select("_row").hint("shuffle_hash"), "_row", "left_semi").drop("_row")
