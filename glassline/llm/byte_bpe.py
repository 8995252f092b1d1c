"""Byte-level BPE encoding and decoding.

A corpus repeats its words far more often than it invents new ones. Encoding therefore
sends only the distinct words of each block of documents through a shuffle, where every
distinct word of the corpus is encoded once, and joins the resulting ids back to the
blocks, which are put together by position. The blocks themselves stay where they are: they
wait as files in the shared work folder.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from glassline.llm.tables import open_folder, shared_folder, store

# The split pattern that belongs to the rank files: contractions, letters, digits and other
# characters, each with one leading space at most, and runs of white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
BLOCK_BYTES = 32 << 20
_WORDS_AT_ONCE = 1 << 19
_TEXTS_AT_ONCE = 1000

# Cuts a text only where the split pattern does: contractions, letters and digits, other
# characters, white space. Python counts four control characters as white space that are not.
_WORDS = re.compile(r"'(?:[sdmt]|ll|ve|re)| ?[^\W_]+| ?(?:[^\w\s]|[_\x1c-\x1f])+"
                    r"|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*columns: pa.Array) -> bytes:
    """Arrow columns of equal length as one compressed binary value."""
    batch = pa.RecordBatch.from_arrays(list(columns), names=[str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> list[pa.Array]:
    return pa.ipc.open_stream(data).read_next_batch().columns


class _Block:
    """Documents as numbers of their words, in order of appearance."""

    def __init__(self):
        self.ids, self.lengths, self.numbers, self.size = [], [], [], 0
        self.words: defaultdict[str, int] = defaultdict()
        self.words.default_factory = self.words.__len__

    def add(self, key, text: str) -> None:
        found = _WORDS.findall(text)
        self.numbers.append(np.fromiter(map(self.words.__getitem__, found), np.uint32, len(found)))
        self.lengths.append(len(found))
        self.ids.append(key)
        self.size += len(text)

    def write(self, files, name: str, id_type: pa.DataType, homes: np.ndarray) -> None:
        """Write ids, lengths, the slice of each word, and the numbers byte by byte.

        Early words are the frequent ones, so the high bytes are mostly 0 and shrink well.
        """
        numbers = np.concatenate(self.numbers)
        self.numbers = []
        columns = [pa.array(self.ids, id_type), pa.array(self.lengths, pa.int64()), pa.array(homes)]
        with files.open_output_stream(name) as out:
            for column in (*columns, *(pa.array((numbers >> np.uint32(8 * i)).astype(np.uint8))
                                       for i in range(4))):
                part = _pack(column)
                out.write(len(part).to_bytes(8, "little") + part)


def _read_block(files, name: str) -> list[pa.Array]:
    with files.open_input_stream(name) as source:
        return [_unpack(source.read(int.from_bytes(source.read(8), "little")))[0] for _ in range(7)]


def _number_words(folder: str, slices: int, id_type: pa.DataType, block_bytes: int):
    """Write blocks of documents; return their distinct words, one row per block and slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)

        def finish(block: _Block) -> pa.RecordBatch:
            name = uuid.uuid4().hex
            homes = np.fromiter((zlib.crc32(w.encode()) % slices for w in block.words), np.uint32,
                                len(block.words))
            block.write(files, f"{root}/{name}", id_type, homes)
            by_home = defaultdict(list, {0: []})  # a block without words has a row too
            for word, home in zip(block.words, homes.tolist()):
                by_home[home].append(word)
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(by_home)), pa.array(by_home, pa.int32()),
                 pa.array([_pack(pa.array(w, pa.string())) for w in by_home.values()], pa.binary())],
                names=["block", "slice", "words"])

        block = _Block()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                block.add(key.as_py(), text.as_py() or "")
                if block.size >= block_bytes:
                    yield finish(block)
                    block = _Block()
        if block.ids:
            yield finish(block)
        pa.default_memory_pool().release_unused()
    return run


def _encode_words(ranks: dict[bytes, int]):
    """Encode each distinct word of a slice once, for all blocks that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                    special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            out = []
            for data in batch["words"]:
                words = _unpack(data.as_py())[0].to_pylist()
                known.update((w, np.array(encoder.encode_ordinary(w), np.uint32).tobytes())
                             for w in words if w not in known)
                found = [known[w] for w in words]
                lengths = np.fromiter(map(len, found), np.uint32, len(found)) // 4
                tokens = np.frombuffer(b"".join(found), np.uint32)
                out.append(_pack(pa.array([lengths]), pa.array([tokens])))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["slice"], pa.array(out, pa.binary())],
                names=["block", "slice", "tokens"])
    return run


def _assemble(folder: str, schema: pa.Schema):
    """Replace the word numbers of each block by the words' token ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name, slices in zip(batch["block"], batch["slices"]):
                ids, lengths, homes, *planes = _read_block(files, f"{root}/{name}")
                found = [_unpack(t.as_py()) for t in slices.values.field("tokens")]
                in_order = np.concatenate([f[0].flatten().to_numpy() for f in found]).astype(np.int64)
                tokens = np.concatenate([f[1].flatten().to_numpy() for f in found])
                order = np.argsort(homes.to_numpy(), kind="stable")
                length, start = np.empty_like(in_order), np.empty_like(in_order)
                length[order] = in_order
                start[order] = np.cumsum(in_order) - in_order
                yield from _documents(ids, np.cumsum(lengths.to_numpy()), planes, length, start,
                                      tokens, schema)
                pa.default_memory_pool().release_unused()
    return run


def _documents(ids, ends, planes, length, start, tokens, schema) -> Iterator[pa.RecordBatch]:
    """Token ids of the documents of a block, some documents at a time."""
    first = 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + _WORDS_AT_ONCE, "right")))
        own = sum(p[begin:ends[last - 1]].to_numpy().astype(np.int64) << 8 * i
                  for i, p in enumerate(planes))
        counts = length[own]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(offsets[-1]) + np.repeat(start[own] - offsets[:-1], counts)
        flat = tokens[at].astype("<u4")
        bounds = offsets[ends[first:last] - begin]
        packed = [x.tobytes() for x in np.split(flat, bounds[:-1])]
        yield pa.RecordBatch.from_arrays(
            [ids.slice(first, last - first), pa.array(packed, pa.binary())], schema=schema)
        first = last


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode every text, without special tokens.

    Returns one row per row of ``docs``: the id and ``token_ids``, a binary value that holds
    the ids as little-endian unsigned 32-bit integers. A null or empty text has no ids. Rows
    may repeat, also with the same or no id.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    result = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("token_ids", T.BinaryType())])
    arrow = to_arrow_schema(result)
    folder = shared_folder(docs, "blocks")
    words = store(docs.select(id_col, F.col(text_col).alias("input text"))
                  .mapInArrow(_number_words(folder, slices, arrow.field(0).type, block_bytes),
                              "block string, slice int, words binary"), "block_words")
    encoded = (words.repartition(slices, "slice")
               .mapInArrow(_encode_words(ranks), "block string, slice int, tokens binary")
               .groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("slice", "tokens"))).alias("slices")))
    return encoded.mapInArrow(_assemble(folder, arrow), result)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a ``decoded`` column: the bytes that the token ids stand for.

    Joins the ids of each batch with the table of token bytes, which is no larger than the
    vocabulary. The result is binary, as ids need not form whole characters. Null ids give
    no bytes; an id outside the vocabulary is an error.
    """
    columns = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*[encoded.schema[c] for c in columns],
                           T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        table = pa.array(table, pa.binary())

        def spell(ids: bytes) -> bytes:
            tokens = np.frombuffer(ids, "<u4")
            parts = (table.take(pa.array(tokens[i:i + _WORDS_AT_ONCE])).buffers()[2]
                     for i in range(0, len(tokens), _WORDS_AT_ONCE))
            return b"".join(p.to_pybytes() for p in parts)

        for batch in (b.slice(i, _TEXTS_AT_ONCE) for b in batches
                      for i in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            out = [spell(ids.as_py() or b"") for ids in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns],
                                              pa.array(out, pa.binary())], names=schema.names)

    return encoded.select(*columns).mapInArrow(run, schema)
