"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.config import BROADCAST_MAX_ROWS, scratch_path


def write_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later passes read the written columns instead of recomputing the plan,
    and the files survive the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_checked(checked: DataFrame, name: str) -> DataFrame:
    """Write checked rows to a folder of valid rows and one of rejects, and read both back.

    ``checked`` has ``valid`` and what rejects lack. Under a new folder,
    ``valid=true`` is the output that later steps read; ``valid=false`` holds
    the rejects.
    """
    path = scratch_path(checked.sparkSession, name)
    checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a multi-pass job's input once; see ``write_table``."""
    return write_table(df)


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, derived: bool = False) -> DataFrame:
    """Join ``big`` with a lookup side, broadcasting it only when proven small.

    The lookup side is counted first; a side ``derived`` from a large input
    is persisted by that count, so the join reuses it instead of computing
    it again (a lost block is recomputed from its plan). Up to ``max_rows``
    rows it is broadcast: the big side is then never shuffled, which also
    makes a hot key harmless. Above that the join falls back to a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    if derived:
        small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
