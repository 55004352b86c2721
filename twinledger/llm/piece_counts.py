"""Token counts of a unigram tokenizer, without building its tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character of a word; dynamic programming carries the best score and the piece
count of that best path.  Where two paths score the same, the longer last
piece wins, as in the tokenizer.  A character that no single piece covers
costs the lowest score less ``UNKNOWN_PENALTY`` and counts one piece per UTF-8
byte.  Blanks separate words and mark their start; pieces never cross them.

NULL and empty texts have 0 tokens.  Rows are kept one for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.text import whole_text

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Best score and piece count of words under a unigram vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words: dict[str, tuple[int, float]] = {}

    def word(self, word: str) -> tuple[int, float]:
        """(pieces, score) of one word.  Matches come by their end, longest first."""
        best: list[tuple[int, float] | None] = [(0, 0.0)] + [None] * len(word)

        def close(end: int, covered: bool) -> None:
            if not covered:
                count, score = best[end - 1]
                if best[end] is None or score + self.unknown > best[end][1]:
                    best[end] = (count + len(word[end - 1].encode()), score + self.unknown)

        at, covered = 1, False
        for last, (length, piece_score) in self.matches.iter(word):
            while at <= last:
                close(at, covered)
                at, covered = at + 1, False
            count, score = best[at - length]
            if best[at] is None or score + piece_score > best[at][1]:
                best[at] = (count + 1, score + piece_score)
            covered = covered or length == 1
        while at <= len(word):
            close(at, covered)
            at, covered = at + 1, False
        return best[-1]

    def text(self, text: str) -> tuple[int, float]:
        """(pieces, score) of a whole text; each distinct word is solved once."""
        if not text:
            return 0, 0.0
        parts = text.replace(WORD_START, " ").split(" ")
        parts = parts if parts[0] else parts[1:]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in {word for word in parts if word not in self.words}:
            self.words[word] = self.word(WORD_START + word)
        found = [self.words[word] for word in parts]
        return sum(count for count, _ in found), sum(score for _, score in found)


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """One counter per Python worker, with the words it has seen."""
    return PieceCounter(read_vocabulary(model_file))


def count_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens and score (of the best path) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in batches:
            counts, scores = zip(*[counter.text(x.as_py()) for x in batch.column(1)]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "n_tokens", "score"]
            )

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id bigint, n_tokens bigint, score double")
