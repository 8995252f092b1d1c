"""Typed readers for the operational tables and the change, touch and body feeds.

Each table is read with its declared schema. Before the read, the footers of all its files
are checked, so that a missing or mistyped column fails the job instead of silently
reading NULLs. Only footers are touched for that check; no data is scanned.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline import schemas
from glassline.sources.files import open_address


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    """Path of one table under a source folder (one Parquet file or folder per table)."""
    path = posixpath.join(location, f"{name}.parquet")
    return path


def _check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _footers(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each file the columns that its footer declares, as text."""
    def columns(file: str) -> str:
        try:
            files, path = open_address(file)
        except pa.ArrowInvalid:  # a store that only Spark reads: the file stands for itself
            return file
        return "\n".join(sorted(f"{f.name} {f.type}" for f in pq.read_schema(path, filesystem=files)))

    for part in parts:
        yield part.assign(columns=part["file"].map(columns))


def _file_of_each_kind(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for every set of columns that occurs. Tasks read the footers."""
    if len(files) < 2:
        return files
    found = (spark.createDataFrame([(f,) for f in files], "file string")
             .mapInPandas(_footers, "file string, columns string"))
    return [r[0] for r in found.groupBy("columns").agg(F.min("file")).select("min(file)").collect()]


def read_typed(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on mismatched columns."""
    stored = spark.read.parquet(path)
    _check_schema(stored.schema, schema, name)
    kinds = _file_of_each_kind(spark, stored.inputFiles())
    if len(kinds) > 1:
        for file in kinds:
            _check_schema(spark.read.option("basePath", path).parquet(file).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of the nine operational tables with its declared schema."""
    return read_typed(spark, table_path(location, name), schemas.SOURCE_SCHEMAS[name], name)


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the nine operational tables; keys are the table names."""
    return {name: read_table(spark, location, name) for name in schemas.SOURCE_TABLES}


def source_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row per operational table: ``table_name, row_count`` (repeats included).

    The counts come from one union of per-table aggregates, so Spark answers them from
    Parquet metadata-light scans in a single job.
    """
    tables = read_sources(spark, location)
    parts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # An empty table has no group; report it with a zero count.
    names = spark.createDataFrame([(n,) for n in schemas.SOURCE_TABLES], "table_name string")
    return (names.join(F.broadcast(out), "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("long")
                    .alias("row_count")))


IMAGES = ("before", "after")


def known_images(raw: DataFrame) -> DataFrame:
    """Change rows whose image is exactly 'before' or 'after' (repeats kept)."""
    return raw.filter(F.col("image").isin(*IMAGES))


def split_change_images(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split change rows into known images and rows set aside (unknown image value).

    Known rows are made distinct: rows repeated word for word count once.
    """
    set_aside = raw.filter(~F.coalesce(F.col("image").isin(*IMAGES), F.lit(False)))
    return known_images(raw).dropDuplicates(), set_aside


def read_installer_changes(spark: SparkSession, path: str, streaming: bool = False,
                           dedupe: bool = True) -> DataFrame:
    """Installer row images (``before``/``after``) with the declared schema.

    Batch reads drop exact repeats and rows with an unknown image value. A streaming
    read returns the raw typed rows; the streaming jobs drop repeats with state.
    """
    schema = schemas.INSTALLER_CHANGES
    if streaming:
        return spark.readStream.schema(schema).parquet(path)
    raw = read_typed(spark, path, schema, "installer_changes")
    if not dedupe:
        return raw
    known, _ = split_change_images(raw)
    return known


def read_unknown_images(spark: SparkSession, path: str) -> DataFrame:
    """Change rows whose image is not exactly 'before' or 'after' (set aside)."""
    raw = read_typed(spark, path, schemas.INSTALLER_CHANGES, "installer_changes")
    return split_change_images(raw)[1]


def read_installation_touches(spark: SparkSession, path: str, streaming: bool = False,
                              dedupe: bool = True) -> DataFrame:
    """Installation saves with the declared schema; repeated rows count once (batch, ``dedupe``)."""
    schema = schemas.INSTALLATION_TOUCHES
    if streaming:
        return spark.readStream.schema(schema).parquet(path)
    saves = read_typed(spark, path, schema, "installation_touches")
    return saves.dropDuplicates() if dedupe else saves


def read_posted_bodies(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Posted message batches with the declared schema (repeats kept)."""
    schema = schemas.POSTED_BODIES
    if streaming:
        return spark.readStream.schema(schema).parquet(path)
    return read_typed(spark, path, schema, "posted_bodies")


def read_timezone_replies(spark: SparkSession, path: str) -> DataFrame:
    """The time-zone service's answers, one per pair of coordinates."""
    return read_typed(spark, path, schemas.TIMEZONE_REPLIES, "timezone_replies").dropDuplicates()
