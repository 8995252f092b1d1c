"""Label the language of every word of a text, and of the text, with a linear-chain model.

The model is a conditional random field: weights for a word's lexicon entry, affixes and
letter n-grams say how well it fits each language, and learned transitions say how likely
the language changes from one word to the next. Texts may switch between languages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.tables import add_columns

SLOTS = 1 << 16
UNKNOWN = "und"
_PASSAGE = 16
_SEQUENCE = 4
_MAX_WORDS = 300_000
_CELLS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class Model:
    """Weights by (feature slot, language) and by (language, next language)."""
    languages: list[str]
    words: np.ndarray
    changes: np.ndarray


def letters(word: str) -> str:
    """The letters of a word."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of words made of letters: their slots, and the number of each one's word.

    A word's features are its entry in the lexicon and its runs of two to four characters,
    with a mark before and behind the word, so that runs with a mark are its affixes.
    """
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    slots = [np.array([zlib.crc32(w.encode()) % SLOTS for w in words], np.int64)]
    owners = [np.arange(len(words))]
    run = codes
    for size in (2, 3, 4):
        run = run[:-1] * np.uint32(0x01000193) ^ codes[size - 1:]
        whole = owner[size - 1:] == owner[:1 - size]
        mixed = (run[whole] + np.uint32(size)) * np.uint32(2654435761)
        slots.append((mixed >> np.uint32(16)).astype(np.int64))
        owners.append(owner[size - 1:][whole])
    return np.concatenate(slots), np.concatenate(owners)


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """How well each word fits each language."""
    slots, owners = features(words)
    scores = [np.bincount(owners, w[slots], len(words)) for w in weights.T]
    return np.array(scores).reshape(-1, len(words)).T


def marginals(fit: np.ndarray, changes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The probability of each language for each word, by the forward-backward algorithm.

    ``fit`` has a score for (word, text, language); texts end at their ``lengths``, which must
    not increase from one text to the next. Also returns the two parts that the result is made
    of: how likely each language is given the words up to one, and given those after it.
    """
    size, _, count = fit.shape
    local = np.exp(fit - fit.max(axis=2, keepdims=True)) + 1e-30
    steps = np.exp(changes).astype(fit.dtype)
    open_texts = (np.arange(size)[:, None] < lengths[None, :]).sum(axis=1)
    forward, backward = np.ones_like(local), np.ones_like(local)
    total = np.ones((count, 1), fit.dtype)  # a product with ones is the quickest short sum
    for t in range(size):
        n = open_texts[t]
        now = local[t, :n] * (forward[t - 1, :n] @ steps) if t else local[0]
        forward[t, :n] = now / (now @ total)
    for t in range(size - 2, -1, -1):
        n = open_texts[t + 1]
        now = (local[t + 1, :n] * backward[t + 1, :n]) @ steps.T
        backward[t, :n] = now / (now @ total)
    found = forward * backward
    found /= found.sum(axis=2, keepdims=True)
    found[np.arange(size)[:, None] >= lengths[None, :]] = 0
    return found, forward, local * backward


def training_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   per_language: int = 300) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, and not over twice that: (language, text).

    A text is taken if the hash of its content is small, so a rerun takes the same ones. Equal
    texts count once. The documents are read twice, however many languages there are.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return []
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])])
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) * 2.0 ** -53
    in_language = Window.partitionBy("lang").orderBy("place", "text")
    found = (known.withColumn("place", place).where(F.col("place") < rates[F.col("lang")]).distinct()
             .withColumn("rank", F.row_number().over(in_language))
             .where(F.col("rank") <= 2 * per_language).collect())
    return sorted((r["lang"], r["text"]) for r in found)


def train(texts: list[tuple[str, str]], rounds: int = 5, passages: int = 6, seed: int = 0) -> Model:
    """Fit the model to texts with one known language each.

    Passages of texts in different languages are chained into sequences, from which it also
    learns how rarely the language changes. Returns a model without languages for no texts.
    """
    languages = sorted({lang for lang, _ in texts})
    random = np.random.default_rng(seed)
    found: list[tuple[int, list[str]]] = []
    for lang, text in texts:
        own = [w for w in map(letters, text.lower().split()) if w]
        for start in random.permutation(range(0, len(own), _PASSAGE))[:passages]:
            found.append((languages.index(lang), own[start:start + _PASSAGE]))
    count = len(languages)
    words, changes = np.zeros((SLOTS, count)), np.zeros((count, count))
    past = [np.zeros_like(words), np.zeros_like(changes)]
    for _ in range(rounds):
        order = random.permutation(len(found))
        for start in range(0, len(order), _SEQUENCE * 64):
            part = order[start:start + _SEQUENCE * 64]
            chains = [part[i:i + _SEQUENCE] for i in range(0, len(part), _SEQUENCE)]
            rows = [[(found[k][0], w) for k in chain for w in found[k][1]] for chain in chains]
            rows.sort(key=len, reverse=True)
            lengths = np.array([len(r) for r in rows])
            true = np.array([lang for r in rows for lang, _ in r])
            own, spot = np.unique([w for r in rows for _, w in r], return_inverse=True)
            slots, owners = features(own.tolist())
            place = np.arange(lengths.max())[None, :] < lengths[:, None]
            fit = np.zeros((*place.shape, count))
            fit[place] = word_scores(own.tolist(), words)[spot]
            likely, before, after = marginals(fit.transpose(1, 0, 2), changes, lengths)
            pairs = before[:-1, :, :, None] * np.exp(changes) * after[1:, :, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            seen = np.zeros_like(changes)
            for row in np.split(true, np.cumsum(lengths)[:-1]):
                np.add.at(seen, (row[:-1], row[1:]), 1)
            error = np.eye(count)[true] - likely.transpose(1, 0, 2)[place]
            by_word = [np.bincount(spot, e, len(own)) for e in error.T]
            steps = [np.column_stack([np.bincount(slots, e[owners], SLOTS) for e in by_word]),
                     seen - pairs[place.T[1:]].sum(axis=0)]
            for weights, step, squares in zip((words, changes), steps, past):
                squares += step ** 2
                weights += 0.2 * step / np.sqrt(squares + 1e-8)
    return Model(languages, words.astype(np.float32), changes)


def labeler(model: Model) -> Callable[[list[str | None]], tuple[list[str], list[float]]]:
    """A function from texts to their languages and how sure these are."""
    known: dict[str, int] = {}
    fits = [np.zeros((0, len(model.languages)), np.float32)]

    def look_up(texts: list[list[str]]) -> None:
        new = list({w for words in texts for w in words if w not in known})
        bare = [(w, x) for w, x in zip(new, map(letters, new)) if x]
        known.update(zip(new, [-1] * len(new)))
        if bare:
            first = len(fits[0])
            fits[0] = np.concatenate([fits[0], word_scores([x for _, x in bare], model.words)
                                      .astype(np.float32)])
            known.update((w, first + i) for i, (w, _) in enumerate(bare))

    def label(texts: list[str | None]) -> tuple[list[str], list[float]]:
        if len(known) > _MAX_WORDS:
            known.clear()
            fits[0] = fits[0][:0]
        split = [(t or "").lower().split() for t in texts]
        look_up(split)
        spots = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split]
        spots = [s[s >= 0] for s in spots]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        order = sorted((k for k in range(len(texts)) if len(spots[k])), key=lambda k: -len(spots[k]))
        while order and model.languages:
            # The longest texts come first and few at a time: all are padded to the longest.
            size = max(1, _CELLS_AT_ONCE // len(spots[order[0]]))
            group, order = order[:size], order[size:]
            lengths = np.array([len(spots[k]) for k in group])
            fit = np.zeros((lengths.max(), len(group), len(model.languages)), np.float32)
            for i, k in enumerate(group):
                fit[:lengths[i], i] = fits[0][spots[k]]
            share = marginals(fit, model.changes, lengths)[0].sum(axis=0) / lengths[:, None]
            for k, best, score in zip(group, share.argmax(axis=1), share.max(axis=1)):
                names[k], scores[k] = model.languages[best], min(float(score), 1.0)
        return names, scores
    return label


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language of most words, and ``score``, their share.

    Only the text counts. A null text or one without letters is ``und`` with score 0, as is
    every text if the model knows no language.
    """
    def compute():
        label = labeler(model)

        def function(texts: pa.Array) -> list[pa.Array]:
            names, scores = label(texts.to_pylist())
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return function

    return add_columns(docs, text_col, [T.StructField("lang_pred", T.StringType()),
                                        T.StructField("score", T.DoubleType())], compute)
