"""SentencePiece BPE encoding from a table of last tokens.

Merging is greedy: of all neighbouring symbols whose join is a piece, the pair
with the best score joins, the leftmost of equals first.  No join ever crosses
the border between two final tokens, so the tokens of a prefix that ends at a
border are the first tokens of the whole, and every prefix has one last token.

1. An Aho-Corasick automaton lists the pieces that end at each character.  The
   last token of a prefix is the one that stays apart from the last token of
   what is before it; whether two tokens stay apart depends on them alone.
2. From the end of the text, the stored last tokens give the ids backwards.

Work and memory grow with the length of a text, never with its square.  A
character without a piece is written as its UTF-8 bytes.  NULL and empty texts
have the end id alone.  Rows are kept one for one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from twinledger.llm.text import whole_text

BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
NEVER = float("-inf")
ROWS_AT_ONCE = 256
# Words are remembered up to this many characters in all, and longer words not at all.
CACHED_CHARS = 16_000_000
CACHED_WORD = 64
CACHED_PAIRS = 1 << 18


class PieceEncoder:
    """Encodes texts with the pieces and scores of a sentencepiece BPE model."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Where blanks only start a piece, no piece spans two words and each word is encoded once.
        self.by_word = not any(BLANK in piece.lstrip(BLANK) for piece in self.ids)
        # How each piece is joined from two others, as the piece that its first and last parts go into.
        self.parts: dict[str, tuple[str, str]] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            tokens, last_join = self.merged(piece)
            if len(tokens) == 1:
                self.matches.add_word(piece, len(piece))
                if last_join:
                    self.parts[piece] = last_join
        self.matches.make_automaton()
        # Pieces whose joins get worse step by step; only for these does the score tell when a join happens.
        self.ordered = {p for p in self.ids if len(p) == 1}
        for piece in sorted(self.parts, key=len):
            if all(part in self.ordered and (len(part) == 1 or self.scores[part] > self.scores[piece]) for part in self.parts[piece]):
                self.ordered.add(piece)
        self.last_parts = {piece: self.edge(piece, 1) for piece in self.ordered}
        self.first_parts = {piece: self.edge(piece, 0) for piece in self.ordered}
        self.words: dict[str, list[int]] = {}
        self.held = 0
        self.stay_apart = lru_cache(maxsize=CACHED_PAIRS)(self.test_border)

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The tokens of a short text by merging alone, and the two parts of the last join."""
        tokens, last = list(text), None
        while True:
            found = [(-self.scores[a + b], at) for at, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in self.scores]
            if not found:
                return tokens, last
            at = min(found)[1]
            last = tokens[at], tokens[at + 1]
            tokens[at : at + 2] = ["".join(last)]

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts at the start (0) or end (1) of a piece, from its character to the whole, with the score at which each grows."""
        parts, score = [], NEVER
        while True:
            parts.append((piece, score))
            if len(piece) == 1:
                return parts[::-1]
            piece, score = self.parts[piece][side], self.scores[piece]

    def test_border(self, left: str, right: str) -> bool:
        """Whether merging both tokens' characters never joins across their border.

        The parts at the border grow in the order of their scores; a join of
        both must not come before either grows.
        """
        if not (left in self.ordered and right in self.ordered):
            return self.merged(left + right)[0] == [left, right]
        last, first = self.last_parts[left], self.first_parts[right]
        i = j = 0
        while True:
            (a, next_left), (b, next_right) = last[i], first[j]
            across = self.scores.get(a + b)
            # Equal scores join from the left.
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left >= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> list[int]:
        """For every prefix of ``word``, the length of its last token."""
        last = [0] * (len(word) + 1)

        def settle(end: int, lengths: list[int]) -> None:
            for length in lengths:
                start = end - length
                if not start or self.stay_apart(word[start - last[start] : start], word[start:end]):
                    last[end] = length
                    return
            last[end] = 1

        end, lengths = 1, []
        for at, length in self.matches.iter(word):
            while end <= at:
                settle(end, lengths)
                end, lengths = end + 1, []
            lengths.append(length)
        while end <= len(word):
            settle(end, lengths)
            end, lengths = end + 1, []
        return last

    def encode_word(self, word: str) -> list[int]:
        last, end, ids = self.last_tokens(word), len(word), []
        while end:
            token = word[end - last[end] : end]
            known = self.ids.get(token)
            ids += [self.byte_ids[b] for b in reversed(token.encode())] if known is None else [known]
            end -= last[end]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a text and the end id."""
        text = self.model.normalize(text)
        ids: list[int] = []
        for word in WORD.findall(text) if self.by_word else [text]:
            known = self.words.get(word)
            if known is None:
                known = self.encode_word(word)
                if len(word) <= CACHED_WORD:
                    if self.held > CACHED_CHARS:
                        self.words, self.held = {}, 0
                    self.words[word] = known
                    self.held += len(word)
            ids += known
        ids.append(self.model.eos_id())
        return ids


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker, with the words it has seen."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (array<int>, end id included) and decoded, the text that the ids stand for, of every row.

    ``model_file`` must be readable on every executor.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    schema = T.StructType([rows.schema["doc_id"]]).add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                decoded = [encoder.model.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
