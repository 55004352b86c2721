"""Removal of long strings that occur earlier in the corpus.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

Sorting all suffixes would shuffle many times the corpus.  Like a difference
cover, a small sample of positions decides for all others, but the sample is
chosen by content: of the short strings inside every window of ``LENGTH``
bytes, the one with the smallest hash is its anchor, so equal windows have
the same anchor at the same place.

1. Each run of windows with one anchor is a row: the anchor's hash, the hash
   of all bytes that the run covers, and where it starts.  A worker that finds
   the same run several times marks all but its earliest, so that a passage
   that millions of documents share meets itself only once per batch.
2. The rows are dealt in ranges of anchor and bytes, which also splits an anchor
   with many surroundings, and read in order as a stream.  Of runs with equal
   bytes the earliest stays and all others are removed whole.
3. Only where one anchor stands in different surroundings are the windows of
   the earliest runs named one by one and compared in the same way.

Texts are hashed a slice at a time, so memory does not grow with their length.
Strings are compared by 64-bit hashes.  NULL texts count as empty.  NULL ids
come first; of rows with the same id, the text with the smaller checksum does,
and identical rows are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.text import whole_text

LENGTH = 100
ANCHOR = 36
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
ROWS_AT_ONCE = 1 << 18
SLICE = 1 << 20
BYTES_AT_ONCE = 1 << 24
ROW = "doc_id bigint, crc bigint, anchor bigint, bytes bigint, place bigint"


@lru_cache(maxsize=None)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, "u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers.  The tables end at twice the length of a slice."""
    return _power_table(base, max(n.bit_length(), 12))[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a text's bytes, from running sums."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, "u1").astype("u8") + np.uint64(1)
        self.sums = np.zeros(len(values) + 1, "u8")
        np.cumsum(values * _powers(BASE, len(values)), out=self.sums[1:])
        self.shift = _powers(INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.shift[start])


def slice_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """anchor, bytes, start and windows of every run of windows with one anchor."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, "i8") for _ in range(4))
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    # The smallest hash of each window, leftmost first, by doubling the width looked at.
    least, width, wanted = (anchors & np.uint64(0xFFFFFFFF00000000)) | at.astype("u8"), 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = (least & np.uint64(0xFFFFFFFF)).astype("i8")
    start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    end = np.append(start[1:], count)
    place = place[start]
    covered = _mixed(hashes.of(start, end - 1 + LENGTH) + (place - start).astype("u8"))
    return anchors[place].view("i8"), covered.view("i8"), start, end - start


def runs(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor, bytes and place (see ``_place``) of all runs, slice by slice."""
    for low in range(0, max(len(data) - LENGTH + 1, 0), SLICE):
        anchor, covered, start, windows = slice_runs(data[low : low + SLICE + LENGTH - 1])
        yield anchor, covered, _place(start + low, windows)


def window_names(data: bytes, found: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Name (hash), 0 and place of every window of the runs at the ``found`` places, slice by slice."""
    place = np.sort(found)
    start, windows = place >> 8, place >> 1 & 127
    for low in range(0, len(data), SLICE):
        here = slice(*np.searchsorted(start, [low, low + SLICE]))
        if here.start == here.stop:
            continue
        n = windows[here]
        at = np.repeat(start[here] - low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        names = Hashes(data[low : low + SLICE + 2 * LENGTH]).of(at, at + LENGTH)
        yield names.view("i8"), np.zeros(len(at), "i8"), _place(at + low, np.ones(len(at), "i8"))


def _place(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Start and number of windows (at most 65) in one number that sorts by start; its last bit marks known repeats."""
    return start << 8 | windows << 1


def _mark_known_repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``rows`` with all but the earliest of equal runs marked and given keys of their own, which spreads them."""
    doc_id, crc, anchor, covered, place = _numbers(rows)
    name = anchor.view("u8") * np.uint64(BASE) + covered.view("u8")
    order = np.argsort(name)
    same = np.diff(name[order]) == 0
    if not same.any():
        return rows
    equal = order[np.append(same, False) | np.append(False, same)]
    equal = equal[np.lexsort((place[equal], crc[equal], doc_id[equal], name[equal]))]
    new = np.append(True, np.diff(name[equal]) != 0)
    first = equal[new][np.cumsum(new) - 1]
    later = np.zeros(len(place), bool)
    later[equal] = (doc_id[equal] != doc_id[first]) | (crc[equal] != crc[first]) | (place[equal] != place[first])
    own = _mixed(place.view("u8") * np.uint64(BASE) + crc.view("u8")).view("i8")
    columns = np.where(later, own, anchor), np.where(later, 0, covered), place | later
    return pa.RecordBatch.from_arrays([*rows.columns[:2], *map(pa.array, columns)], rows.schema.names)


def _numbers(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [column.fill_null(-(1 << 63)).to_numpy() for column in rows.columns]


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.encode(whole_text(), "UTF-8")
    return docs.select("doc_id", F.crc32(text).alias("crc"), text.alias("data"))


def _rows_of(batches: Iterator[pa.RecordBatch], find: Callable[[pa.RecordBatch, int], Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
    """What ``find`` yields for each document of the batches, under the document's keys, some documents at a time."""
    for batch in batches:
        keys, parts, held = [], [], 0
        for i in range(batch.num_rows):
            for part in find(batch, i):
                keys.append(np.full(len(part[0]), i))
                parts.append(part)
                held += len(part[0])
                if held >= ROWS_AT_ONCE:
                    yield _joined(batch, keys, parts)
                    keys, parts, held = [], [], 0
        if held:
            yield _joined(batch, keys, parts)


def _joined(batch: pa.RecordBatch, keys: list[np.ndarray], parts: list[tuple]) -> pa.RecordBatch:
    keyed = batch.select([0, 1]).take(pa.array(np.concatenate(keys)))
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
    return _mark_known_repeats(pa.RecordBatch.from_arrays([*keyed.columns, *columns], ["doc_id", "crc", "anchor", "bytes", "place"]))


def anchored_runs(docs: DataFrame) -> DataFrame:
    """doc_id, crc, anchor, bytes and place of every run of every document."""
    return _keyed(docs).mapInArrow(lambda batches: _rows_of(batches, lambda batch, i: runs(batch.column(2)[i].as_py())), ROW)


def _windows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The windows of the ``wanted`` runs, as rows like those of runs."""

    def find(batch: pa.RecordBatch, i: int) -> Iterator[tuple]:
        found = batch.column(3)[i].values
        return window_names(batch.column(2)[i].as_py(), found.to_numpy()) if found else iter(())

    lists = wanted.groupBy("doc_id", "crc").agg(F.collect_set("place").alias("places"))
    return _with_lists(docs, lists).mapInArrow(lambda batches: _rows_of(batches, find), ROW)


def _compared(dealt: DataFrame) -> DataFrame:
    """doc_id, crc, place and earliest, of the runs that occur earlier and of the earliest ones that need a closer look.

    ``dealt`` has all rows with equal anchor and bytes in one partition.  A
    closer look is due where an anchor has different surroundings.  At both ends
    of a partition, where the neighbour is out of sight, it is taken for granted.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told = None, False  # the earliest of the last group of equal runs, and whether it was given out
        for batch in batches:
            known = (_numbers(batch)[4] & 1).astype(bool)
            if known.any():
                yield _picked(batch, known, False)
                batch = batch.filter(pa.array(~known))
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            doc_id, crc, anchor, covered, place = _numbers(rows)
            new = np.ones(len(anchor), bool)
            new[1:] = (np.diff(anchor) != 0) | (np.diff(covered) != 0)
            firsts = np.flatnonzero(new)
            first = firsts[np.cumsum(new) - 1]
            yield _picked(rows, (doc_id != doc_id[first]) | (crc != crc[first]) | (place != place[first]), False)
            beside = np.diff(anchor[firsts]) == 0
            look = np.append(beside, False)
            look[1:] |= beside
            look[0] = held is None or (look[0] and not told)
            yield _picked(rows, firsts[look], True)
            told = bool(look[-1]) or (told and len(firsts) == 1)
            held = rows.slice(int(firsts[-1]), 1)
        if held is not None and not told:
            yield _picked(held, np.array([0]), True)

    ordered = dealt.sortWithinPartitions("anchor", "bytes", "doc_id", "crc", "place")
    return ordered.mapInArrow(compare, "doc_id bigint, crc bigint, place bigint, earliest boolean")


def _picked(rows: pa.RecordBatch, which: np.ndarray, earliest: bool) -> pa.RecordBatch:
    picked = rows.select([0, 1, 4]).take(pa.array(np.flatnonzero(which) if which.dtype == bool else which))
    return pa.RecordBatch.from_arrays([*picked.columns, pa.array(np.full(picked.num_rows, earliest))], ["doc_id", "crc", "place", "earliest"])


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """Every document with the list of its runs or spans, which is no longer than its text.

    Always the same join of the same columns, so that Spark deals the texts out once for all uses in a query.
    """
    lists = lists.withColumnsRenamed({"doc_id": "_id", "crc": "_crc"})
    keyed = _keyed(docs)
    return keyed.join(lists, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["crc"] == F.col("_crc")), "left").drop("_id", "_crc")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, crc and place of the runs to remove; the bytes that they cover may overlap."""
    compared = config.materialize(_compared(anchored_runs(docs).repartitionByRange("anchor", "bytes")), "repeated_runs")
    windows = _compared(_windows(docs, compared.where("earliest")).repartition("anchor"))
    return compared.unionByName(windows).where("NOT earliest").select("doc_id", "crc", "place")


def spans_of(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal stretches that the runs at these places cover."""
    place = np.sort(place)
    start, end = place >> 8, np.maximum.accumulate((place >> 8) + (place >> 1 & 127) + LENGTH - 1)
    gap = start[1:] > end[:-1]
    return start[np.append(True, gap)], end[np.append(gap, True)]


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, rows, held = 0, [], 0
            for i in range(batch.num_rows):
                data, places = batch.column(1)[i].as_py(), batch.column(2)[i].values
                kept, n_spans = data, 0
                if places:
                    start, end = spans_of(places.to_numpy())
                    edges = zip([0, *end.tolist()], [*start.tolist(), len(data)])
                    kept, n_spans = b"".join([data[a:b] for a, b in edges]), len(start)
                rows.append((len(data), len(data) - len(kept), n_spans, kept))
                held += len(kept)
                if held >= BYTES_AT_ONCE or i == batch.num_rows - 1:
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, i + 1 - done), *columns], names)
                    done, rows, held = i + 1, [], 0

    lists = repeated_runs(docs).groupBy("doc_id", "crc").agg(F.collect_set("place").alias("places"))
    return _with_lists(docs, lists).drop("crc").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
