"""SentencePiece encoding and decoding, for models that merge pairs and fall back to bytes.

However a word goes on, the tokens of its beginning that merging would settle on end in one
certain token. So a table with the last token of every prefix is enough to encode the word: an
automaton finds the pieces that end at a place, and the right one is the one that merging
leaves apart from the last token before it. The tokens are then read from the end backwards.

A text is cut where no piece of the vocabulary can reach across, and each distinct part is
encoded once.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from glassline.llm.tables import add_columns, process_cache

SPACE = "▁"
_MAX_PARTS = 250_000
_MAX_PAIRS = 300_000
_TOKENS = T.ArrayType(T.IntegerType())


class Vocabulary(NamedTuple):
    """A model as merge rules: one entry of each list per token.

    ``formed`` is the place of a token's merge among all merges (-1 for a single character),
    ``left`` and ``right`` are the tokens that it joins. Characters without a piece of their own
    come behind the model's tokens. ``spelled`` holds the ids that stand for a token.
    """
    model: bytes
    pieces: list[str | None]
    formed: list[int]
    left: list[int]
    right: list[int]
    spelled: list[list[int]]
    parts: str


def _merge(piece: str, ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """The symbols that merging leaves of a text, and the last two that it joined."""
    symbols, joined = list(piece), None
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                 if a + b in ranks]
        if not found:
            return symbols, joined
        at = min(found)[1]
        joined = (symbols[at], symbols[at + 1])
        symbols[at:at + 2] = ["".join(joined)]


def _part_pattern(pieces: list[str]) -> str:
    """A pattern whose matches cut a text only where no piece reaches across.

    Characters belong together if they are neighbours in some piece.
    """
    lead = SPACE if all(SPACE not in p.lstrip(SPACE) for p in pieces) else ""
    groups: list[set[str]] = []
    for piece in pieces:
        chars = set(piece.lstrip(lead) if lead else piece)
        if len(piece) > 1 and chars and not any(chars <= g for g in groups):
            apart = [g for g in groups if not g & chars]
            groups = [*apart, chars.union(*(g for g in groups if g & chars))]
    groups.sort(key=len, reverse=True)
    kinds = "|".join(f"[{''.join(map(re.escape, sorted(g)))}]+" for g in groups)
    return f"(?s:{lead and lead + '*'}(?:{kinds or '(?!)'})|{lead and lead + '+|'}.)"


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file; it must be of the kind that merges pairs."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    size = library.vocab_size()
    single_bytes = {library.id_to_piece(i): i for i in range(size) if library.is_byte(i)}
    if len(single_bytes) < 256:
        raise ValueError("the model has no tokens for single bytes")
    texts = {library.id_to_piece(i): i for i in range(size) if not (
        library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
    places = {s: i for i, s in enumerate(sorted({-library.get_score(i) for i in texts.values()}))}
    ranks = {t: places[-library.get_score(i)] for t, i in texts.items() if len(t) > 1}
    strange = sorted(set("".join(ranks)) - texts.keys())
    ids = texts | {c: size + i for i, c in enumerate(strange)}
    count = size + len(strange)
    pieces: list[str | None] = [None] * count
    formed, left, right = [-1] * count, [-1] * count, [-1] * count
    spelled = [[i] for i in range(size)]
    spelled += [[single_bytes[f"<0x{b:02X}>"] for b in c.encode()] for c in strange]
    for text, token in ids.items():
        symbols, joined = _merge(text, ranks)
        if len(symbols) == 1:  # merging never reaches the other pieces
            pieces[token] = text
            if joined:
                formed[token], left[token], right[token] = ranks[text], *map(ids.get, joined)
    return Vocabulary(library.serialized_model_proto(), pieces, formed, left, right, spelled,
                      _part_pattern(list(texts)))


def _part_encoder(vocabulary: Vocabulary):
    """A function from a part of a text to its token ids, as bytes of 32-bit integers."""
    pieces, formed, left, right, spelled = vocabulary[1:6]
    automaton = ahocorasick.Automaton()
    ids = {p: i for i, p in enumerate(pieces) if p}
    for piece, token in ids.items():
        automaton.add_word(piece, (token, len(piece)))
    automaton.make_automaton()
    size = len(pieces)
    # A pair of tokens is one number here, which takes less memory.
    joins = {ids[p[:i]] * size + ids[p[i:]]: formed[t] for p, t in ids.items()
             for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids}
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
    single_bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    apart: dict[int, bool] = {}

    def stay_apart(a: int, b: int) -> bool:
        """Whether merging the text of two tokens ends in these two tokens.

        Takes their merges back, latest first, and looks for one across the border that would
        have come before the merge taken back. Among equal merges the leftmost comes first.
        """
        before = size
        while joins.get(a * size + b, before) >= before:
            if formed[a] > formed[b]:
                before, a = formed[a], right[a]
            elif formed[b] >= 0:
                before, b = formed[b] + 1, left[b]
            else:
                return True
        return False

    def encode(part: str) -> bytes:
        if len(part) == 1 and part not in ids:
            return np.array([single_bytes[b] for b in part.encode()], "<i4").tobytes()
        last: list[tuple[int, int] | None] = [None] * (len(part) + 1)
        for end, found in automaton.iter(part):
            if last[end + 1] is None:
                before = last[end + 1 - found[1]]
                if before is None:  # only the start of the part has no token before it
                    last[end + 1] = found
                    continue
                pair = before[0] * size + found[0]
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > _MAX_PAIRS:
                        apart.clear()
                    fits = apart[pair] = stay_apart(before[0], found[0])
                if fits:
                    last[end + 1] = found
        tokens, end = [], len(part)
        while end:
            token, length = last[end]
            tokens.extend(reversed(spelled[token]))
            end -= length
        return np.array(tokens[::-1], "<i4").tobytes()
    return encode


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, an array of the text's ids without begin and end tokens.

    A null or empty text has no ids. All other columns and rows stay as they are.
    """
    name = hashlib.sha256(vocabulary.model).hexdigest()

    def start():
        kept = process_cache(f"piece_bpe {name}")
        if not kept:
            kept.update(encode=_part_encoder(vocabulary), known={})
        encode_part, known = kept["encode"], kept["known"]
        library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        find_parts = re.compile(vocabulary.parts).findall

        def run(texts: pa.Array) -> list[pa.Array]:
            found, lengths = [], [0]
            for text in texts:
                if len(known) > _MAX_PARTS:
                    known.clear()
                parts = find_parts(library.normalize(text.as_py() or ""))
                known.update((p, encode_part(p)) for p in set(parts).difference(known))
                found.append(b"".join(map(known.__getitem__, parts)))
                lengths.append(len(found[-1]) // 4)
            ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
            return [pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), ids)]
        return run

    return add_columns(docs, text_col, [T.StructField("token_ids", _TOKENS)], start)


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    """Put a replacement character for one wrong byte and go on behind it."""
    return "�", error.start + 1


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the token ids stand for.

    The space that encoding puts in front is taken off. Bytes that form no character give a
    replacement character each. Null ids give an empty text; an id outside the vocabulary is an
    error.
    """
    def start():
        library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        tokens = [library.id_to_piece(i) for i in range(library.vocab_size())]
        leads = np.array([t.startswith(SPACE) and not library.is_byte(i) for i, t in enumerate(tokens)])
        silent = np.array([library.is_control(i) for i in range(len(tokens))])
        table = pa.array([
            bytes([int(t[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i)
            else library.decode([i]).encode() if library.is_unknown(i)
            else t.replace(SPACE, " ").encode() for i, t in enumerate(tokens)], pa.large_binary())
        strip = library.normalize("a").startswith(SPACE)
        codecs.register_error("replace byte", _replace_byte)

        def run(ids: pa.Array) -> list[pa.Array]:
            flat = ids.flatten()
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spelled = table.take(flat)
            offsets = np.frombuffer(spelled.buffers()[1], np.int64)[:len(flat) + 1]
            data = memoryview(spelled.buffers()[2] or b"")
            numbers, found, first = flat.to_numpy(), [], 0
            for end in ends.tolist():
                text = bytes(data[offsets[first]:offsets[end]]).decode(errors="replace byte")
                while first < end and silent[numbers[first]]:
                    first += 1
                found.append(text[1:] if strip and first < end and leads[numbers[first]] else text)
                first = end
            return [pa.array(found, pa.string())]
        return run

    return add_columns(encoded, ids_col, [T.StructField("decoded", T.StringType())], start)
