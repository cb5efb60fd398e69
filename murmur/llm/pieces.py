"""SentencePiece encoding through a table of prefixes.

For byte-pair models every prefix of a text has one encoding, and it differs
from the encoding of a shorter prefix only in its end. So it is enough to
store the *last* piece of each prefix. An Aho-Corasick automaton lists the
pieces that end at a position; a piece is the last one of that prefix if it is
compatible with the last piece of the prefix before it, that is, if the two
stay apart when their joined text is encoded. The ids are then read backwards
from the end of the text, in time linear in its length.

Pieces never continue over a word's start mark, so texts are encoded word by
word and frequent words are remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from murmur.llm.common import broadcast_value, text_slices
from murmur.sources.tables import read_table

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Smaller units, for vocabularies without pieces that hold a letter beside punctuation.
LETTER = "A-Za-zÀ-ɏ"
MIXED = re.compile(f"[{LETTER}][^\\w{MARK}]|[^\\w{MARK}][{LETTER}]")
PART = re.compile(f"{MARK}*[{LETTER}]+(?!\\w)|{MARK}*[^\\w{MARK}]+(?=[{LETTER}{MARK}])|{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 48
MODEL_FILE = "piece_bpe_32k.model"

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceEncoder:
    """Encode text with a byte-pair SentencePiece model (byte fallback, a start
    mark before the text, no other normalisation)."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in range(len(sp))]
        self.pieces = [sp.id_to_piece(i) for i in range(len(sp))]
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        # Merges run from the highest score to the lowest; single characters are there from the start.
        self.turn = {i: -1.0 if len(p) == 1 else -sp.get_score(i) for p, i in self.ids.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                last: list[tuple[int, int]] = []
                if self.merge(piece, last) != [i]:
                    continue  # merging never arrives at this piece
                self.halves[i] = last[-1]
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = [len(p) for p in self.pieces]
        self.units = WORD if any(MIXED.search(p) for p in self.ids) else PART
        self.apart: dict[int, bool] = {}
        self.decimal = [str(i) for i in range(len(sp))]
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str, steps: list[tuple[int, int]] | None = None) -> list[int]:
        """Encode by merging the best neighbours first, leftmost on a tie.
        Characters outside the vocabulary get negative numbers."""
        symbols: list[int | None] = [self.ids.get(c, -1 - ord(c)) for c in text]
        ends = list(range(1, len(text) + 1))
        starts = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and (after := ends[at]) < len(text) and symbols[at] >= 0 and symbols[after] >= 0:
                joined = self.ids.get(self.pieces[symbols[at]] + self.pieces[symbols[after]])
                if joined is not None:
                    heapq.heappush(queue, (self.turn[joined], at, symbols[at], symbols[after], joined))

        for at in range(len(text) - 1):
            offer(at)
        while queue:
            _, at, left, right, joined = heapq.heappop(queue)
            after = ends[at]
            if symbols[at] != left or after >= len(text) or symbols[after] != right:
                continue
            if steps is not None:
                steps.append((left, right))
            symbols[at], symbols[after], ends[at] = joined, None, ends[after]
            if ends[at] < len(text):
                starts[ends[at]] = at
            offer(at)
            offer(starts[at])
        return [s for s in symbols if s is not None]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the joined text of two pieces gives the two again.

        The merges that made them are undone from the last to the first. At
        each state the pieces that touch at the border must not merge before
        the merge that took one of them away.
        """
        left_until = right_until = float("inf")
        while True:
            joined = self.ids.get(self.pieces[left] + self.pieces[right])
            if joined is not None and self.turn[joined] < left_until and self.turn[joined] <= right_until:
                return False
            if left not in self.halves and right not in self.halves:
                return True
            if right not in self.halves or left in self.halves and self.turn[left] > self.turn[right]:
                left_until, left = self.turn[left], self.halves[left][1]
            else:
                right_until, right = self.turn[right], self.halves[right][0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Fill the table of last pieces, then read the ids from the end."""
        last = [-1] * (len(word) + 1)
        last[0] = start = len(self.pieces)
        if not word.startswith(MARK + MARK):  # runs of marks have scores outside the order of merges
            lengths, apart, width = self.lengths, self.apart, start + 1
            for end, piece in self.automaton.iter(word):
                if last[end + 1] < 0:
                    before = last[end + 1 - lengths[piece]]
                    fits = apart.get(before * width + piece)
                    if fits is None:
                        fits = before in (start, -1) or self.stay_apart(before, piece)
                        apart[before * width + piece] = fits
                    if fits:
                        last[end + 1] = piece
        if -1 in last:  # such a run, or a character outside the vocabulary
            return tuple(
                chain.from_iterable([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode()] for i in self.merge(word))
            )
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= self.lengths[last[at]]
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known = self.known
        words = self.units.findall(MARK + text.replace(" ", MARK))
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        for word in [w for w in set(words) if len(w) > REMEMBERED_CHARS]:
            del known[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def encoder_for(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once in each Python worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text, decode the ids, and return digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    text in UTF-8). Null and empty texts have no tokens. ``model_path`` is read
    on the driver; the model, a file of fixed size, is sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = broadcast_value(docs.sparkSession, f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model.value)
        for rows, texts in text_slices(batches):
            ids = [encoder.encode(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(encoder.decimal.__getitem__, x)).encode()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model in TOKENIZER_DIR."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_and_decode(read_table(spark, tables_dir, "documents"), model_path)
