"""SentencePiece BPE encoding by a table of last tokens, one per prefix of a word.

The merges of a text's prefixes agree: each prefix has one encoding, so one last token.  An
automaton over the vocabulary lists all pieces that end at a position; the last token is the
one that is compatible with the last token of the prefix before it, which a memoised merge of
the two alone tells.  The ids are then read off the table backwards.  The time is linear in
the word's length, and frequent words are remembered within a fixed bound.

Defined results for odd input: a null or empty text has no ids and decodes to the empty text;
characters outside the vocabulary become byte pieces; repeated rows give equal results; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from vitrine.llm.memo import Memo
from vitrine.llm.text import texts

SPACE = "▁"
#: Stands in the table for the start of a word and for characters outside the vocabulary,
#: next to which every piece is possible.
OUTSIDE = -1


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts normalised texts where no piece of the vocabulary can reach across.

    That is before a space mark that follows another character, and after a run of letters and
    digits, unless a piece has its last character before a sign.
    """
    crossing = {a for piece in pieces for a, b in zip(piece, piece[1:]) if a.isalnum() and not b.isalnum()}
    uncut = f"(?<![{re.escape(''.join(sorted(crossing)))}])" if crossing else ""
    return re.compile(rf"{SPACE}*[^\W_]++{uncut}|{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes and decodes texts as the model's own library does, without sampling."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        sp = self.processor
        ids = [i for i in range(sp.get_piece_size())
               if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.pieces = {i: sp.id_to_piece(i) for i in ids}
        self.scores = {piece: sp.get_score(i) for i, piece in self.pieces.items()}
        if any(sp.is_unused(i) for i in ids) or any(
                SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("models with unused pieces or with spaces inside pieces aren't supported")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.lengths = {i: len(piece) for i, piece in self.pieces.items()}
        self.cut = word_pattern(self.scores).findall
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            if len(piece) == 1 or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.known = {piece for piece in self.scores if len(piece) == 1}
        self.compatible = Memo(self._compatible)
        self.words = Memo(self.word_ids)

    def merged(self, text: str) -> list[str]:
        """A short text after all merges, best score and then leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, pair: int) -> bool:
        """Whether two pieces, 32 bits each, stay apart when they follow one another."""
        a, b = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
        return self.merged(a + b) == [a, b]

    def word_ids(self, word: str) -> tuple[int, ...]:
        """The ids of one word, from the last token of each of its prefixes."""
        last: list[int | None] = [None] * (len(word) + 1)
        last[0] = OUTSIDE
        if not self.known.issuperset(word):
            for k, char in enumerate(word, 1):
                if char not in self.known:
                    last[k] = OUTSIDE
        lengths, compatible = self.lengths, self.compatible
        for end, token in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - lengths[token]]
                if before == OUTSIDE or before is not None and compatible[before << 32 | token]:
                    last[end + 1] = token
        found: list[int] = []
        k = len(word)
        while k:
            token = last[k]
            if token == OUTSIDE:
                found.extend(self.byte_ids[b] for b in reversed(word[k - 1].encode()))
                k -= 1
            else:
                found.append(token)
                k -= lengths[token]
        found.reverse()
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        words = self.cut(self.processor.normalize(text))
        ids = list(chain.from_iterable(map(self.words.__getitem__, words)))
        self.words.trim()
        self.compatible.trim()
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per Python process."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of every text and what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [own.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([own.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")
