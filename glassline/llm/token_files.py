"""Flat files of token ids with document offsets.

Documents are written in order of their ids. Each file of ids is a plain run of little-endian
unsigned integers (16 bits if the vocabulary fits, else 32), to be memory-mapped. Beside it
lie 64-bit offsets, one more than documents, and the documents' ids. The manifest table lists
the files; the sums of the ids in all files before a file make its base.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.tables import open_folder, process_cache, shared_folder, store

_MAX_WORDS = 1_000_000
_TEXTS_AT_ONCE = 500
_IDS_AT_ONCE = 1 << 20
# A run of letters with punctuation behind it, which no tokenizer rule joins. The small form of
# one letter ends in a mark that joins with punctuation.
_LETTERS = re.compile(r"([^\W\d_İ]*)([!-&(-/:-@\[-`{-~]*)")


def _word_encoder(tokenizer: str):
    """A function from a text to the token ids of its words, each encoded once.

    For tokenizers that drop white space: words between spaces and line feeds do not
    influence each other. Tasks that follow each other in one process share the words they
    know. Words are forgotten when there are too many of them.
    """
    kept = process_cache(f"token_files {hashlib.sha256(tokenizer.encode()).hexdigest()}")
    if not kept:
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(tokenizer)
        vocabulary = library.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        kept.update(library=library, ends=ends, known={"": b""})
    library, ends = kept["library"], kept["ends"]
    known: dict[str, bytes] = kept["known"]

    def encode_each(words: list[str]) -> None:
        """Encode many words in one go, and cut the ids where a token ends a word.

        None of the words may be one that the tokenizer drops.
        """
        ids = np.array(library.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        cuts = np.flatnonzero(ends[ids]) + 1
        if len(words) > 1 and len(cuts) == len(words) and len(ids) == cuts[-1]:
            data = ids.tobytes()
            known.update((w, data[4 * i:4 * j]) for w, i, j in
                         zip(words, [0, *cuts.tolist()], cuts.tolist()))
        elif len(words) == 1:
            known[words[0]] = ids.tobytes()
        else:  # some word has more parts than one
            encode_each(words[:len(words) // 2])
            encode_each(words[len(words) // 2:])

    def learn(words: set[str]) -> None:
        parts = {w: m.groups() for w in words if (m := _LETTERS.fullmatch(w))}
        new = [x for x in {x for pair in parts.values() for x in pair} if x not in known]
        for start in range(0, len(new), 1000):
            encode_each(new[start:start + 1000])
        known.update((w, known[a] + known[b]) for w, (a, b) in parts.items())
        for word in words - parts.keys():
            encode_each([word])

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > _MAX_WORDS:
            known.clear()
            known[""] = b""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        learn({w for words in split for w in words if w not in known})
        return [b"".join(map(known.__getitem__, words)) for words in split]
    return encode


def _write_files(folder: str, tokenizer: str, end_id: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode = _word_encoder(tokenizer)
        files, root = open_folder(folder)
        # Another attempt at this task writes other files, and the manifest lists only those
        # of the attempt that succeeded.
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        lengths = [0]
        with (files.open_output_stream(f"{name}.tokens") as tokens,
              files.open_output_stream(f"{name}.documents") as out,
              pa.ipc.new_stream(out, pa.schema([first.schema.field(0)])) as documents):
            batch = first
            while batch is not None:
                documents.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0)], schema=pa.schema([first.schema.field(0)])))
                for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    texts = batch.column(1).slice(start, _TEXTS_AT_ONCE).fill_null("").to_pylist()
                    for found in encode(texts):
                        ids = np.append(np.frombuffer(found, "<u4"), end_id)
                        tokens.write(ids.astype(width).tobytes())
                        lengths.append(len(ids))
                batch = next(batches, None)
        offsets = np.cumsum(np.array(lengths, np.uint64)).astype("<u8")
        with files.open_output_stream(f"{name}.offsets") as out:
            out.write(offsets.tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name.removeprefix(root).strip("/")]),
             pa.array([len(lengths) - 1], pa.int64()), pa.array([int(offsets[-1])], pa.int64())],
            names=["part", "file", "documents", "tokens"])
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode all texts and write them to ``folder``, a new one in the work folder by default.

    A folder is given as an address with its scheme, such as ``file:///data/tokens``.

    ``tokenizer`` is the JSON text of a tokenizer whose words do not depend on the white space
    around them; special tokens are not added, but every document ends with ``end_id``. The
    folder must be one that all executors reach. A null or empty text has only ``end_id``.
    Rows with one id lie next to each other, those without an id come first.

    Returns the manifest, in order: ``part, folder, file, width`` (of an id, as numpy names
    it), ``documents, tokens`` (in the file), ``base`` (ids in all files before it).
    """
    folder = folder or shared_folder(docs, "token_files")
    model = json.loads(tokenizer)
    largest = max([end_id, *model["model"]["vocab"].values(),
                   *[t["id"] for t in model.get("added_tokens", [])]])
    width = "<u2" if largest < 1 << 16 else "<u4"
    written = store(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .repartitionByRange("id").sortWithinPartitions("id", "text")
                    .mapInArrow(_write_files(folder, tokenizer, end_id, width),
                                "part int, file string, documents long, tokens long"), "token_parts")
    # One row for each file, so these sums are over a short table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("part", F.lit(folder).alias("folder"), "file", F.lit(width).alias("width"),
                          "documents", "tokens",
                          F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))


def read_token_files(manifest: DataFrame, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """The documents of token files: id, ``start`` (ids of all documents before), ``token_ids``.

    ``token_ids`` holds the ids, with the end id, as little-endian unsigned 32-bit integers.
    Files on a mounted file system are memory-mapped, others are read document by document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, root = open_folder(row["folder"])
                name = f"{root}/{row['file']}"
                with files.open_input_file(f"{name}.offsets") as f:
                    offsets = np.frombuffer(f.read(), "<u8").astype(np.int64)
                size = np.dtype(row["width"]).itemsize
                local = isinstance(files, pafs.LocalFileSystem)
                with (pa.memory_map(f"{name}.tokens") if local
                      else files.open_input_file(f"{name}.tokens") as tokens,
                      files.open_input_stream(f"{name}.documents") as source):
                    at = 0
                    for ids in pa.ipc.open_stream(source):
                        done = 0
                        while done < ids.num_rows:
                            stop = int(np.searchsorted(offsets, offsets[at] + _IDS_AT_ONCE, "right")) - 1
                            stop = min(max(stop, at + 1), at + ids.num_rows - done)
                            tokens.seek(int(offsets[at]) * size)
                            data = np.frombuffer(tokens.read(int(offsets[stop] - offsets[at]) * size),
                                                 row["width"]).astype("<u4")
                            cuts = offsets[at + 1:stop] - offsets[at]
                            yield pa.RecordBatch.from_arrays(
                                [ids.column(0).slice(done, stop - at),
                                 pa.array(offsets[at:stop] + row["base"]),
                                 pa.array([x.tobytes() for x in np.split(data, cuts)], pa.binary())],
                                names=[id_col, "start", "token_ids"])
                            done, at = done + stop - at, stop

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())])
    partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(partitions, "part").mapInArrow(run, schema)
