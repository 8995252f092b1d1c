"""Drop lines that many documents share, with an index of all lines seen so far.

The index is a set of runs: tables of line hashes, sorted, each with the number of documents
that hold the line and the largest of their ids. Every batch of documents is anti-joined with
the runs, which takes out the lines that they have settled, and adds the rest as a run. When a
level has enough runs, they are merged into one run of the next level, so a corpus that
arrives in n batches has about log n runs to join.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassline.llm.tables import store

_SPACE = " \t\n\v\f\r"


def line_key(line: Column, min_chars: int = 40) -> Column:
    """A 128-bit hash of a line without outer white space and with A-Z as a-z.

    Null for lines that are shorter than ``min_chars`` characters after that.
    """
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    folded = F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(F.char_length(bare) >= min_chars, F.unhex(F.md5(folded)))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = 40) -> DataFrame:
    """The keys of the lines that each document holds: ``id, key``."""
    keys = F.transform(lines_of(F.col(text_col)), lambda x: line_key(x, min_chars))
    return docs.select(F.col(id_col).alias("id"),
                       F.explode(F.array_distinct(keys)).alias("key")).where("key IS NOT NULL")


class LineRuns:
    """Sorted runs of line hashes, by level: ``key, docs, last_id``.

    A line is frequent when at least ``min_docs`` documents hold it. Rows that share an id
    are one document, and so are all rows without an id. All rows of an id belong in one batch.
    """

    def __init__(self, min_docs: int = 5, runs_per_level: int = 3):
        self.min_docs = min_docs
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch (``id, key``) as a new run; merge levels that are full.

        Lines that a run knows as frequent and in a document with a larger id are left out:
        nothing in this batch can change what happens to them.
        """
        new = (lines.select("key", "id").distinct().groupBy("key")
               .agg(F.count("*").alias("docs"), F.max("id").alias("last_id")))
        if self.levels:
            settled = self._rows().where(F.col("docs") >= self.min_docs).select(
                F.col("key").alias("known key"), F.col("last_id").alias("known id"))
            new = new.join(settled, (F.col("key") == F.col("known key"))
                           & (F.col("last_id") <= F.col("known id")), "left_anti")
        run = self._sorted(new)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.runs_per_level:
                return
            run = self._sorted(self._merged(self.levels[level]))
            self.levels[level] = []

    def frequent(self) -> DataFrame:
        """The frequent lines of all batches and the largest id that holds each: ``key, last_id``."""
        return self._merged([self._rows()]).where(F.col("docs") >= self.min_docs).select("key", "last_id")

    def _rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [run for level in self.levels for run in level])

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key")
                .agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id")))

    @staticmethod
    def _sorted(rows: DataFrame) -> DataFrame:
        return store(rows.sortWithinPartitions("key"), "line_runs")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` without the lines of ``min_docs`` documents or more, except in the one with the largest id.

    The documents are indexed in batches, by a hash of their ids. The text keeps its other
    lines, joined by line feeds; new columns ``n_lines`` and ``n_dropped`` count the lines
    before and those dropped. A text that is null or loses all its lines becomes empty. Rows
    that share an id count as one document and keep or lose a line together, and so do rows
    without an id, which lose the lines that a document with an id also has.
    """
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    lines = store(document_lines(docs, id_col, text_col, min_chars).withColumn("batch", batch),
                  "lines", "batch")
    runs = LineRuns(min_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    gone = (lines.join(runs.frequent(), "key")
            .where(~F.col("id").eqNullSafe(F.col("last_id")))
            .groupBy(F.col("id").alias("gone id"))
            .agg(F.collect_set("key").alias("gone keys")))
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    texts = lines_of(F.col(f"doc.{text_col}"))
    kept = F.when(F.col("gone keys").isNull(), texts).otherwise(F.filter(
        texts, lambda x: ~F.coalesce(F.array_contains("gone keys", line_key(x, min_chars)),
                                     F.lit(False))))
    return (docs.select(F.struct(*names).alias("doc"))
            .join(gone, F.col(f"doc.{id_col}").eqNullSafe(F.col("gone id")), "left")
            .select("doc", F.size(texts).cast("long").alias("n_lines"), kept.alias("kept"))
            .select(*[F.array_join("kept", "\n").alias(c) if c == text_col
                      else F.col(f"doc.`{c}`") for c in names],
                    "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")))
