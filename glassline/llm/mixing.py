"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.tables import store

# Rates above this are split, as the table of their probabilities would grow long.
_HIGH_RATE = 500


def tempered_weights(docs: DataFrame, exponent: float = 0.7, source_col: str = "source") -> DataFrame:
    """Target weights that flatten the sources' sizes: ``source, weight``.

    A source weighs its number of documents to the power ``exponent``: 1 leaves the mix as
    it is, 0 gives every source the same share. Documents without a source are a source.
    """
    return (docs.groupBy(F.col(source_col).alias("source"))
            .agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source",
                     size: float = 1.0) -> DataFrame:
    """How often each document of a source is to appear on average: ``source, rate``.

    The mix holds ``size`` times as many documents as ``docs``, shared out by ``weights``
    (``source, weight``). Sources without documents are left out of the shares; those without
    a weight, or with one under 0, get rate 0.
    """
    counts = docs.groupBy(F.col(source_col).alias("own")).agg(F.count("*").alias("n"))
    wanted = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    both = (counts.join(wanted, F.col("own").eqNullSafe(F.col("source")), "left")
            .select(F.col("own").alias("source"), "n",
                    F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    total = both.agg(F.struct(F.sum("n").alias("n"), F.sum("weight").alias("weight")).alias("all"))
    share = F.col("weight") / F.when(total.scalar()["weight"] > 0, total.scalar()["weight"])
    return both.select("source", F.coalesce(share * total.scalar()["n"] * size / F.col("n"),
                                            F.lit(0.0)).alias("rate"))


def _poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... up to where nothing is left."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["sums"]))


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        seed: int = 0) -> DataFrame:
    """Repeat every document a Poisson-distributed number of times and shuffle all copies.

    ``rates`` has one mean number of copies per source (``source, rate``). The number of a
    document is found by inverting the Poisson distribution at a point that hashes its id and
    the seed, so a rerun repeats it. A high rate is the sum of several equal ones, each with a
    point of its own. Documents of a source without a rate do not appear.
    Returns the columns of ``docs``, in an order by hash that mixes all sources; equal rows
    get equal numbers. A row without an id is told apart by its other columns.
    """
    # Once stored, the size of this table is known, and Spark sends it to the documents
    # instead of moving them, unless there are too many sources for that.
    parts = F.greatest(F.ceil(F.col("rate") / _HIGH_RATE), F.lit(1)).cast("int")
    steps = store(rates.select(F.col("source").alias("mix source"), parts.alias("mix parts"),
                               _poisson_steps(F.col("rate") / parts).alias("mix steps")), "source_rates")
    key = F.col(f"doc.{id_col}")
    others = [F.col(f"doc.`{f.name}`") for f in docs.schema.fields if isinstance(f.dataType, T.AtomicType)]
    key_hash = F.when(key.isNotNull(), F.xxhash64(F.lit(seed), key)).otherwise(
        F.xxhash64(F.lit(seed), *others))

    def draw(hashed: Column) -> Column:
        point = F.shiftrightunsigned(hashed, 11) * 2.0 ** -53
        return F.size(F.filter("mix steps", lambda s: s <= point))

    more = F.aggregate(F.sequence(F.lit(1), F.col("mix parts") - 1), F.lit(0),
                       lambda n, part: n + draw(F.xxhash64("key hash", part)))
    times = draw(F.col("key hash")) + F.when(F.col("mix parts") > 1, more).otherwise(0)
    copies = (docs.select(F.struct("*").alias("doc")).withColumn("key hash", key_hash)
              .join(steps, F.col(f"doc.{source_col}").eqNullSafe(F.col("mix source")))
              .withColumn("times", times)
              .where("times > 0")
              .select("doc", "key hash", F.explode(F.sequence(F.lit(1), "times")).alias("copy")))
    place = F.when(key.isNotNull(), F.xxhash64(F.lit(seed), F.lit("order"), key, F.col("copy"))).otherwise(
        F.xxhash64(F.lit("order"), "key hash", "copy"))
    return (copies.withColumn("place", place).repartition("place")
            .sortWithinPartitions("place").select("doc.*"))
