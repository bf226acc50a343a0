"""Reading and writing tables: scans, previews, appends, snapshots, exports.

The format is configuration: Parquet by default, or any Spark data source
(JDBC, Cassandra, Delta) given by name and options. Writes never overwrite
a path that the same plan reads; keyed overwrites go to a new snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Every row and column of a table, with the table's own schema."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_if_exists(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   **options: str) -> DataFrame | None:
    """The table, or None if nothing was ever written to it."""
    try:
        return read_table(spark, path, fmt, **options)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA",
                                  "TABLE_OR_VIEW_NOT_FOUND"):
            return None
        raise


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of the folder, spread over at least the cluster's cores."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a table that arrives in fewer splits than there are cores.

    A small file with one row group is read by one task; page extraction
    over it would then use one core. Large inputs already have many splits
    and pass through unchanged, so they pay no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``key``, so an operator can check the input.

    A top-k: each task keeps its own n smallest rows before one small merge.
    """
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def append_table(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                 **options: str) -> None:
    """Add rows to a table without rewriting the rows already stored.

    Stores that options address, such as a keyspace and a table, take no path.
    """
    df.write.format(fmt).options(**options).mode("append").save(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: tuple[str, ...] = (), **options: str) -> None:
    """Write a new table version at a fresh path (fails if the path exists)."""
    writer = df.write.format(fmt).options(**options).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def upsert_rows(stored: DataFrame, new_rows: DataFrame, key: str,
                keys: DataFrame | None = None) -> DataFrame:
    """Keyed overwrite as a plan: stored rows whose key matches no new row,
    plus the new rows. Stored rows with a null key stay; ``new_rows`` must
    already hold one row per key. ``keys`` may give the new keys by a
    cheaper plan than ``new_rows`` (the same set of non-null keys), so that
    the anti join does not recompute the new rows' other columns."""
    kept_keys = (keys if keys is not None else new_rows).select(key) \
        .where(F.col(key).isNotNull())
    survivors = stored.join(kept_keys, stored[key].eqNullSafe(kept_keys[key]), "left_anti")
    return survivors.unionByName(new_rows.select(*stored.columns))


def export_partitioned(df: DataFrame, path: str, partition_col: str,
                       fmt: str = "parquet") -> None:
    """Write a folder partitioned by one column; a rerun replaces only the
    partitions it writes (dynamic partition overwrite). Null values get
    their own partition folder.

    Rows are brought together by the partition value; Spark splits a value that
    holds a large share of the rows over as many tasks as its size needs.
    """
    (df.hint("rebalance", F.col(partition_col)).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).save(path))
