"""How far the sources of a corpus differ in their words, language by language.

Each language gets its own vocabulary and one sparse vector of term counts per document. The
vectors are summed by source. Term rates are whole numbers, in parts per thousand million, so
results do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.tables import add_columns, store, utf8
from glassline.session import fresh_work_path

_CELLS_AT_ONCE = 500_000
# Stands in every document, so that no vocabulary is empty. No term holds a space.
_MARK = b" "


def split_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``terms`` in place of the text: the mark, then all terms in order.

    Terms are runs of letters and characters beyond ASCII, with A-Z as a-z.
    """
    def start():
        table = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()

        def run(texts: pa.Array) -> list[pa.Array]:
            found = [[_MARK, *text.translate(table).split()] for text in utf8(texts)]
            return [pa.array(found, pa.list_(pa.binary())).cast(pa.list_(pa.string()))]
        return run

    return add_columns(docs, text_col, [T.StructField("terms", T.ArrayType(T.StringType()))],
                       start).drop(text_col)


def _language_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, n`` for the documents of one language."""
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs,
                            vocabSize=2 ** 31 - 1).fit(docs)
    names = docs.sparkSession.createDataFrame(enumerate(model.vocabulary), "at int, term string")
    vector = F.unwrap_udt("counts")
    cells = F.explode(F.arrays_zip(vector["indices"].alias("at"), vector["values"].alias("n")))
    return (model.transform(docs).select("lang", "source", cells.alias("cell"))
            .groupBy("lang", "source", F.col("cell.at").alias("at"))
            .agg(F.sum("cell.n").cast("long").alias("n"))
            .join(names, "at").where(F.col("term") != _MARK.decode())
            .select("lang", "source", "term", "n"))


def count_terms(docs: DataFrame, min_docs: int = 30, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often each source uses each term that ``min_docs`` documents of its language hold.

    Returns the counts over 0 (``lang, source, term, n``) and all pairs of ``lang, source`` that
    have documents. Nulls count as empty texts. There is one job per language; its vocabulary
    goes through the driver.
    """
    spark = docs.sparkSession
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit(""))
                          for c in (lang_col, source_col, text_col))
    # One pass over the texts lays the terms out by language. Folder names need plain characters.
    path = fresh_work_path(spark, "llm", "terms")
    (split_terms(docs.select(lang.alias("lang"), source.alias("source"), text.alias("text")), "text")
     .withColumn("part", F.concat(F.lit("x"), F.hex("lang"))).write.partitionBy("part").parquet(path))
    rows = spark.read.schema("lang string, source string, terms array<string>, part string").parquet(path)
    groups = store(rows.groupBy("lang", "source").agg(F.count("*").alias("docs")), "term_groups")
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    for part in (groups.groupBy("lang").agg(F.sum("docs").alias("docs"))
                 .where(F.col("docs") >= min_docs).select(F.hex("lang")).collect()):
        counts = counts.unionByName(_language_counts(rows.where(F.col("part") == f"x{part[0]}"), min_docs))
    return store(counts, "term_counts"), groups.select("lang", "source")


def _rate(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """Parts per thousand million of a term, as if every term had been seen five times more."""
    exact = "decimal(20,0)"
    share = F.call_function("div", F.lit(10 ** 9).cast(exact) * (F.col(count) + 5).cast(exact),
                            F.nullif(F.col(total) + 5 * F.col(terms), F.lit(0)).cast(exact))
    return F.lit(1) + share


def _compare_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of rate differences between all sources of a language, over a slice of its terms.

    Each source is compared with what the others have for terms that they lack, by sorted sums,
    and then corrected for the terms that they hold.
    """
    for batch in batches:
        for lang, cells in zip(batch["lang"], batch["cells"]):
            columns = cells.values
            sources = columns.field("source").dictionary_encode()
            terms = columns.field("term").dictionary_encode()
            names = sources.dictionary
            row = sources.indices.to_numpy()
            held = terms.indices.is_valid().to_numpy(zero_copy_only=False)
            rate = columns.field("rate").to_numpy()
            lacking = np.zeros(len(names), np.int64)
            lacking[row[~held]] = rate[~held]
            order = np.argsort(row[held], kind="stable")
            row, rate = row[held][order], rate[held][order]
            term = terms.indices.drop_null().to_numpy()[order]
            count = len(terms.dictionary)
            ends = np.searchsorted(row, np.arange(len(names) + 1))
            for own in range(len(names)):
                mine = np.full(count, lacking[own])
                mine[term[ends[own]:ends[own + 1]]] = rate[ends[own]:ends[own + 1]]
                ascending = np.sort(mine)
                sums = np.concatenate([[0], np.cumsum(ascending)])
                below = np.searchsorted(ascending, lacking)
                value = lacking * (2 * below - count) + sums[-1] - 2 * sums[below]
                change = np.abs(mine[term] - rate) - np.abs(mine[term] - lacking[row])
                changes = np.concatenate([[0], np.cumsum(change)])
                value += changes[ends[1:]] - changes[ends[:-1]]
                others = np.arange(len(names)) != own
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(names) - 1), pa.repeat(names[own], len(names) - 1),
                     names.filter(pa.array(others)), pa.array(value[others])],
                    names=["lang", "source", "item", "value"])


def audit_sources(counts: DataFrame, groups: DataFrame, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the sum of all differences between the term rates of the source and of each
    other source of its language. Part ``term`` has the ``top_terms`` terms that the source uses
    most beyond the rate of the language. Ranks go by value, then item.
    """
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = store(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                  .na.fill(0, ["total", "terms", "all_total"]), "source_sizes")
    rates = store(counts.join(sizes, ["lang", "source"]).join(by_term, ["lang", "term"])
                  .select("lang", "source", "term", _rate("n").alias("rate"),
                          _rate("all_n", "all_total").alias("usual")), "term_rates")

    # Each slice of the terms also has every source once without a term, with its rate for terms
    # that it lacks.
    slices = rates.count() // _CELLS_AT_ONCE + 1
    cells = rates.select("lang", "source", "term", "rate",
                         F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"))
    lacking = (sizes.withColumn("none", F.lit(0)).select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.coalesce(_rate("none"), F.lit(0)).alias("rate"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice")))
    pairs = (cells.unionByName(lacking).groupBy("lang", "slice")
             .agg(F.collect_list(F.struct("source", "term", "rate")).alias("cells"))
             .mapInArrow(_compare_slices, "lang string, source string, item string, value long")
             .groupBy("lang", "source", F.lit("pair").alias("part"), "item")
             .agg(F.sum("value").alias("value")))
    terms = rates.where("rate > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("rate") - F.col("usual")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part")
                                .orderBy(F.desc("value"), "item")).alias("rank")
    return (pairs.select("*", place)
            .unionByName(terms.select("*", place).where(F.col("rank") <= top_terms)))
