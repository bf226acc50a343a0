"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import checkpoint_dir, staging_path


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder.

    Later reads survive the loss of any executor, and plans built on the
    result start from the stored rows instead of repeating the work.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a table of their own in the checkpoint folder.

    Unlike those of ``stored``, their size is known when the next query is
    planned, so Spark can send a small table to all tasks of a join.
    """
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sample_of(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by a hash of ``key``.

    The choice is made where the rows lie, so that no task and not the driver
    sees more than its part of the sample. It is the same in every run.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
