"""Idempotent Parquet sinks.

Every write goes to one partition named by its load or micro-batch id: writing the same
id again replaces that partition only, so a rerun or a replayed micro-batch leaves exactly
one copy.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "batch_id"


def write_partition(df: DataFrame, path: str, batch_id: str | int,
                    partition_col: str = PARTITION_COLUMN) -> None:
    """Replace partition ``batch_id`` of the Parquet table at ``path`` with ``df``.

    The partition's folder is written by name, so a frame without rows empties it and still
    leaves its columns to read.
    """
    df.write.mode("overwrite").parquet(f"{path}/{partition_col}={quote(str(batch_id), safe='')}")


def append_queue(rows: DataFrame, path: str, batch_id: str | int) -> None:
    """Store queue rows (queue columns in order) as batch ``batch_id`` of the queue log."""
    from glassline import schemas
    write_partition(rows.select(*schemas.QUEUE_COLUMNS, *[c for c in rows.columns
                                                          if c not in schemas.QUEUE_COLUMNS]),
                    path, batch_id)


def append_outbox(requests: DataFrame, path: str, batch_id: str | int) -> None:
    """Store pending requests (with their nested elements) as batch ``batch_id``."""
    write_partition(requests, path, batch_id)


def read_partition(spark: SparkSession, path: str, batch_id: str | int,
                   schema: T.StructType | None = None,
                   partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """Rows of one partition, without the partition column."""
    df = spark.read.parquet(path).filter(F.col(partition_col) == str(batch_id))
    df = df.drop(partition_col)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                        partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """All partitions of a log table, or an empty frame when nothing was written yet.

    The partition column is kept as a string.
    """
    full = T.StructType(schema.fields + [T.StructField(partition_col, T.StringType())])
    try:
        df = spark.read.schema(full).parquet(path)
        df.schema  # resolves the path
        return df
    except Exception as exc:  # a log that does not exist yet is an empty log
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log table with the columns it was written with, without the partition column;
    an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.parquet(path).drop(PARTITION_COLUMN)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a new folder) and read it back.

    Cuts the lineage of a result that later steps read several times: they read the
    written files instead of recomputing (or re-planning) the whole plan, and a lost
    executor does not send the job back to the sources.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BUCKET_COLUMN = "key_bucket"
DEFAULT_BUCKETS = 256


def key_bucket(key: str, buckets: int = DEFAULT_BUCKETS):
    """Hash bucket of a key column, used to lay out keyed logs."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, batch_id: str | int, key: str,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace micro-batch ``batch_id`` of a log laid out by hash bucket of ``key``.

    Readers that need only some keys read only their buckets (partition pruning). Rows are
    gathered by bucket first, so that a bucket gets few files; large buckets are split.
    """
    (df.withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
     .hint("rebalance", BUCKET_COLUMN)
     .withColumn(PARTITION_COLUMN, F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN, PARTITION_COLUMN).parquet(path))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame,
                 key: str, up_to_batch: int, buckets: int = DEFAULT_BUCKETS,
                 exact: bool = True) -> DataFrame:
    """Rows of a bucketed log for the given keys, from micro-batches up to ``up_to_batch``.

    Without ``exact``, rows of other keys in the same buckets come along, which spares a join
    for a caller that joins the rows anyway.

    The touched buckets (at most ``buckets`` small integers) are the only values brought
    to the driver; they become a partition filter, so untouched buckets are not read.
    """
    touched = [r[0] for r in keys.select(key_bucket(key, buckets).alias("b")).distinct()
               .collect()]
    full = T.StructType(schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType()),
                                         T.StructField(PARTITION_COLUMN, T.StringType())])
    try:
        log = spark.read.schema(full).parquet(path)
        log.schema
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    rows = (log.filter(F.col(BUCKET_COLUMN).isin(touched)
                       & (F.col(PARTITION_COLUMN).cast("long") <= up_to_batch))
            .drop(BUCKET_COLUMN, PARTITION_COLUMN))
    return rows.join(keys, key, "left_semi") if exact else rows
