"""Byte-level BPE encoding and decoding with tiktoken.

Ranks come from a local file.  Each match of the split pattern is encoded
separately, without special tokens.  Long texts are cut where the pattern
always starts a new match, so the ids do not depend on the cuts and memory
stays bounded; decoding joins raw bytes, so a character may span tokens.

NULL counts as the empty text, which has no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinledger.llm.text import whole_text

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
ROWS_AT_ONCE = 256
LONG_RUN = 10_000
# Blanks as the split pattern sees them: Python's, without the four separators that it also counts.
LONG_BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")
# A blank or line break after a visible ASCII character, letter or digit always starts a new match.
SAFE_CUT = re.compile(r"(?<=[!-~\w])[ \n]")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters, cut only at safe places."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, enc: tiktoken.Encoding) -> list[int]:
    """The ids of ``text``.

    A run of blanks is one match up to its last blank, however long it is.
    Very long runs overflow the library's pattern matcher, so they are passed
    to its encoder as the single match that they are.
    """
    ids: list[int] = []
    for piece in pieces(text):
        start = 0
        for run in LONG_BLANKS.finditer(piece) if len(piece) > LONG_RUN else ():
            end = run.end() - (run.end() < len(piece))
            ids += enc.encode_ordinary(piece[start : run.start()])
            ids += enc._encode_single_piece(piece[run.start() : end])
            start = end
        ids += enc.encode_ordinary(piece[start:])
    return ids


def encode_documents(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """doc_id and ids (array<int>) of every row; ``rank_file`` must be readable on every executor.

    ``decode`` adds ``decoded``, the bytes that the ids stand for, made by the
    same Python worker: a second step would hold another worker and
    vocabulary beside each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encode(text, enc) for text in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array(map(enc.decode_bytes, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = docs.select("doc_id", whole_text().alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema.add("decoded", T.BinaryType())
    return rows.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for."""

    @F.udf("binary", useArrow=True)
    def decoded(ids):
        return encoding(rank_file).decode_bytes(ids)

    return encoded.withColumn("decoded", decoded("ids"))
