"""A binary store of token ids with a shared compression dictionary.

Every document's ids, with an end id appended, are one zstandard frame.  All
frames share one dictionary, trained on serialized id arrays, so short
documents compress well on their own.  Frames are packed into blocks in
ascending doc_id order; a block lists the byte offset of each document, so one
document can be read without decompressing its neighbours.

Layout of a store (Parquet, so that any file system Spark knows will do):
``dictionary`` has one row (dictionary_hash, dictionary); ``blocks`` has
part, block, first_doc_id, last_doc_id, start (ids of the part before this
block), dictionary_hash, doc_ids, ends (byte offsets), n_tokens and payload.

NULL texts count as empty and hold the end id alone.  NULL doc_ids come
first; rows with the same doc_id stand side by side.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinledger import config
from twinledger.llm.text import whole_text

END_ID = 2
# The dictionary is trained on the first characters of this many documents, picked by hash.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
ROWS_AT_ONCE = 2048
WORDS_AT_ONCE = 2000
# The words that a worker remembers have so many characters at most; with their ids they take about 20 bytes for each.
CACHED_CHARS = 12_000_000
# Texts are encoded together up to so many characters; a longer one comes alone.
CHARS_AT_ONCE = 1 << 22
BLANK_BEFORE_BLANK = "[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace()) + "] "


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    The tokenizer always starts a new piece at a blank that follows a visible
    character, so such words can be encoded apart.  Texts with other blanks
    before a blank are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w and not w[-1].isspace()]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            (ids,) = self._encode([" " + " ".join(some)])
            cuts = np.flatnonzero(self.starts_word[ids]) * 4
            raw = ids.tobytes()
            self.words.update((w, raw[a:b]) for w, a, b in zip(some, cuts.tolist(), [*cuts[1:].tolist(), len(raw)]))
        odd = [w for w in words if not w or w[-1].isspace()]
        self.words.update((w, ids.tobytes()) for w, ids in zip(odd, self._encode([" " + w for w in odd])))

    def _word_ids(self, words: np.ndarray) -> pa.Array:
        """The ids of each word with a blank before it."""
        if self.held > CACHED_CHARS:
            self.words, self.held = {}, 0
        new = {w for w in words if w not in self.words}
        self.held += sum(map(len, new))
        self._learn(new)
        ids = [self.words[w] for w in words]
        ends = np.cumsum([0, *map(len, ids)], dtype="<i4")
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(ids))])

    def encode(self, texts: pa.Array, end: bytes = b"") -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, followed by ``end``."""
        whole = pc.match_substring_regex(texts, BLANK_BEFORE_BLANK)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        heads = self._encode(pc.if_else(whole, texts, pc.list_element(parts, 0)).to_pylist())
        firsts = parts.offsets.to_numpy()
        later = np.ones(len(parts.values), bool)
        later[firsts[:-1]] = False
        words = parts.values.filter(pa.array(later)).dictionary_encode()
        ids = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False)).take(words.indices)
        # The ids of a text's words lie side by side.
        _, places, data = ids.buffers()
        cuts = np.frombuffer(places, "<i4")[firsts - np.arange(len(firsts))].tolist() if len(ids) else [0] * len(firsts)
        data = memoryview(data or b"")
        return [b"".join((head.tobytes(), data[a:b], end)) for head, a, b in zip(heads, cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, with the words it has seen."""
    return WordEncoder(tokenizer_file)


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """doc_ids and the ids of their texts (columns 0 and 1), some texts at a time."""
    encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        lengths = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype="i8") // CHARS_AT_ONCE + np.arange(batch.num_rows) // ROWS_AT_ONCE
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for at, to in zip(starts, [*starts[1:], batch.num_rows]):
            part = batch.slice(at, to - at)
            yield part.column(0), encoder.encode(part.column(1), end)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and token_bytes (ids with the end id, little-endian unsigned 32-bit) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded_batches(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "token_bytes"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id bigint, token_bytes binary")


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample; empty where the sample is too small."""
    some = (
        docs.where(F.length("text") > 0)
        .select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .orderBy(F.xxhash64("doc_id"), "text")
        .limit(SAMPLE_DOCUMENTS)
    )
    samples = [bytes(row["token_bytes"]) for row in encode_documents(some, tokenizer_file).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every document and write the store at ``path``."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for doc_ids, ids in encoded_batches(batches, tokenizer_file, end_id):
            frames = pa.array([packer.compress(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([len(x) // 4 for x in ids], pa.int64()), frames], ["doc_id", "n_tokens", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, rows, held = TaskContext.get().partitionId(), 0, 0, [], 0

        def packed() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows)
            ends = np.cumsum([len(f) for f in frames])
            return pa.RecordBatch.from_pylist(
                [{
                    "part": part, "block": block, "first_doc_id": ids[0], "last_doc_id": ids[-1], "start": before,
                    "dictionary_hash": name, "doc_ids": ids, "ends": ends.tolist(), "n_tokens": counts, "payload": b"".join(frames),
                }],
                schema=BLOCK_ARROW,
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += len(row[2])
                if held >= BLOCK_BYTES or len(rows) >= 10_000:
                    yield packed()
                    block, before, rows, held = block + 1, before + sum(r[1] for r in rows), [], 0
        if rows:
            yield packed()

    order = [F.col("doc_id"), F.xxhash64("frame")]
    # One Python step encodes and compresses, so a task holds one worker.  Stored first: dealing rows by range reads them twice.
    frames = docs.select("doc_id", whole_text().alias("text")).mapInArrow(compress, "doc_id bigint, n_tokens bigint, frame binary")
    (
        config.materialize(frames, "token_frames")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(pack, BLOCK_SCHEMA)
        .write.parquet(f"{path}/blocks")
    )


BLOCK_SCHEMA = (
    "part int, block int, first_doc_id bigint, last_doc_id bigint, start bigint, dictionary_hash string, "
    "doc_ids array<bigint>, ends array<bigint>, n_tokens array<bigint>, payload binary"
)
BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()), ("start", pa.int64()), ("dictionary_hash", pa.string())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "ends", "n_tokens")]
    + [("payload", pa.binary())]
)


def _unpack(blocks: DataFrame, dictionary: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, ends, counts, payload = (batch.column(k)[i].as_py() for k in range(5))
                starts = start + np.cumsum([0, *counts[:-1]])
                frames = [payload[a:b] for a, b in zip([0, *ends], ends)]
                for at in range(0, len(doc_ids), ROWS_AT_ONCE):
                    to = at + ROWS_AT_ONCE
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[at:to], pa.int64()), pa.array(starts[at:to]), pa.array([unpacker.decompress(f) for f in frames[at:to]], pa.binary())],
                        ["doc_id", "start", "token_bytes"],
                    )

    columns = blocks.select("start", "doc_ids", "ends", "n_tokens", "payload")
    return columns.mapInArrow(run, "doc_id bigint, start bigint, token_bytes binary")


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it) and token_bytes of every document, or of one.

    For one document only the blocks that can hold it are read, by the
    statistics of their first and last ids.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row per part: as many as the write had partitions.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    wanted = blocks if doc_id is None else blocks.where(f"(first_doc_id IS NULL OR first_doc_id <= {doc_id}) AND last_doc_id >= {doc_id}")
    rows = _unpack(wanted.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("offset")), dictionary)
    return rows if doc_id is None else rows.where(F.col("doc_id") == doc_id)


def store_and_read_back(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write a store (default: in the shared folder) and return what it holds."""
    spark = docs.sparkSession
    path = path or config.run_folder(spark, "token_store")
    write_token_store(docs, path, tokenizer_file)
    return read_token_store(spark, path)
