"""Helpers shared by the corpus operators: stored intermediate tables and Arrow columns."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.session import fresh_work_path
from glassline.sources.files import open_address


TEXTS_AT_ONCE = 2000


def store(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then read finished files: nothing is computed twice, and a lost executor
    does not send them back to the sources. Works for tables without rows.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(df: DataFrame, name: str) -> str:
    """The address of a new folder in the shared work folder, for files that tasks write.

    A work folder without a scheme lies in Spark's default file system.
    """
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(fresh_work_path(spark, "llm", name))
    default = hadoop.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    return path.makeQualified(default, hadoop.Path("/")).toUri().toString()


def open_folder(address: str) -> tuple[pafs.FileSystem, str]:
    """The file system of an address and the path of the folder in it, made if it is missing."""
    files, root = open_address(address)
    files.create_dir(root, recursive=True)
    return files, root


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def add_columns(docs: DataFrame, text_col: str, fields: list[T.StructField],
                compute: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Append columns that Python computes from a text column, some texts at a time.

    ``compute`` runs once per task and returns the function applied to each part. A
    column of ``docs`` with the name of a new one is replaced; rows are neither moved nor
    reordered.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches
                      for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns[1:], *function(columns[0])],
                                             names=[f.name for f in schema.fields])

    return docs.select(F.col(text_col).alias("input text"),
                       *[docs[f"`{f.name}`"] for f in kept]).mapInArrow(run, schema)


def process_cache(name: str) -> dict:
    """A dict that lives as long as the Python process, for the tasks that follow each other in it.

    It is lost with the process, so it may only hold what any task can work out again.
    """
    module = sys.modules.setdefault("_corpus_task_cache", types.ModuleType("_corpus_task_cache"))
    return vars(module).setdefault(name, {})
