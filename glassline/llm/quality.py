"""Quality rules: text statistics and a likelihood ratio between trusted text and the corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.tables import add_columns, utf8

GRAM_BYTES = 4
SLOTS = 1 << 16
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SCALE = 1 << 16
_GRAMS_AT_ONCE = 1 << 21


def gram_slots(text: bytes) -> np.ndarray:
    """The hash slot of every run of ``GRAM_BYTES`` bytes of a text."""
    if len(text) < GRAM_BYTES:
        return np.zeros(0, np.uint32)
    grams = np.ndarray(len(text) - GRAM_BYTES + 1, "<u4", buffer=text, strides=(1,))
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", max_trusted: int = 50_000) -> DataFrame:
    """Gram counts per slot, over all documents (``corpus``) and over trusted ones.

    ``trusted`` has one column of document ids. At most ``max_trusted`` of them, chosen by
    hash, make the trusted sample, so that its ids can be sent to every task; the corpus
    counts cover every text. The result has ``SLOTS`` rows at most.
    """
    ids = (trusted.toDF("trusted id").dropna().distinct()
           .orderBy(F.xxhash64("trusted id"), "trusted id").limit(max_trusted))
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(ids), F.col("id") == F.col("trusted id"), "left")
              .select("text", F.col("trusted id").isNotNull().alias("trusted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), np.int64)
        waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}

        def count(kind: bool) -> None:
            if waiting[kind]:
                counts[int(kind)] += np.bincount(np.concatenate(waiting[kind]), minlength=SLOTS)
                waiting[kind] = []

        size = 0
        for batch in batches:
            for text, kind in zip(utf8(batch["text"]), batch["trusted"].to_pylist()):
                waiting[kind].append(gram_slots(text))
                size += len(text)
                if size > _GRAMS_AT_ONCE:
                    count(False)
                    count(True)
                    size = 0
        count(False)
        count(True)
        total = counts.sum(axis=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (seen, total[seen], counts[1][seen])],
            names=["slot", "corpus", "trusted"])

    return (marked.mapInArrow(run, "slot long, corpus long, trusted long")
            .groupBy("slot").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")))


def log_ratios(counts: DataFrame, smoothing: float = 20.0, coverage: float = 12.0) -> np.ndarray:
    """For each slot, how much likelier it is in trusted text than in the corpus.

    Logarithms of the ratio of two smoothed multinomials, as whole numbers of 1/65536, so
    that sums do not depend on their order.

    A small trusted sample lacks many grams by chance, so trusted text is taken for a mixture
    of the sample and the corpus. The sample makes half of it once it has ``coverage`` grams
    for each slot in use, and a fifth of it with half as many; without trusted text all
    ratios are 0.
    """
    found = np.zeros((2, SLOTS))
    for slot, corpus, trusted in counts.select("slot", "corpus", "trusted").toLocalIterator():
        found[:, slot] = corpus, trusted
    share = max(found[1].sum(), 1.0) / max(found[0].sum(), 1.0)
    # The prior follows the corpus, so a rare gram says little either way.
    ratio = (found[1] + smoothing * share) / (share * (found[0] + smoothing))
    covered = (found[1].sum() / max(np.count_nonzero(found[0]), 1) / coverage) ** 2
    ratio = (covered * ratio + 1) / (covered + 1)
    return np.round(np.log(ratio) * _SCALE).astype(np.int64)


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows.

    Words are runs of characters other than ASCII white space. A line counts as repeated if
    it has a word and equals an earlier line; a word, if one of the windows of three words
    around it is found twice or more in the text.
    """
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(words) > 3:
        known: defaultdict = defaultdict()
        known.default_factory = known.__len__
        spots = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = np.uint64(len(known))
        pairs = spots[:-1] * size + spots[1:]
        if size > 2_000_000:  # three numbers would not fit into 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        windows = pairs[:-1] * size + spots[2:]
        _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = times[place] > 1
        inside = np.zeros(len(words), bool)
        for start in range(3):
            inside[start:start + len(again)] |= again
        repeated = int(inside.sum())
    return (len(words), len(text.translate(None, _SPACE).decode()),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated)


def score_documents(docs: DataFrame, ratios: np.ndarray, text_col: str = "text",
                    threshold: float = -0.2, min_words: int = 50,
                    max_repeat_pct: int = 50) -> DataFrame:
    """``docs`` with text statistics, a quality score and a verdict for every row.

    ``score`` is the mean log ratio per gram (0 without grams). ``base_failed`` marks texts of
    under ``min_words`` words, or with over ``max_repeat_pct`` percent of their words in
    repeated windows. ``kept`` is true for the others that score at least ``threshold``. A
    null text counts as empty. By default a text goes if its grams are, on average, a fifth
    less likely in trusted text than in the corpus.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute():
        def function(texts: pa.Array) -> list[pa.Array]:
            texts = utf8(texts)
            found = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, 5)
            sums = [(int(ratios[s].sum()), len(s)) for s in map(gram_slots, texts)]
            scores = np.array([a / max(b, 1) / _SCALE for a, b in sums], float)
            failed = ((found[:, 0] < min_words)
                      | (100 * found[:, 4] > max_repeat_pct * found[:, 0]))
            return [*[pa.array(c) for c in found.T.copy()], pa.array(scores), pa.array(failed),
                    pa.array(~failed & (scores >= threshold))]
        return function

    fields = [*[T.StructField(n, T.LongType()) for n in names],
              T.StructField("score", T.DoubleType()), T.StructField("base_failed", T.BooleanType()),
              T.StructField("kept", T.BooleanType())]
    return add_columns(docs, text_col, fields, compute)
