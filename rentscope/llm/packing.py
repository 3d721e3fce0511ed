"""Packing documents into training sequences of several window lengths.

Every document's whole windows of the largest length become sequences as they
are. What remains of each document is routed to the smallest window that holds
it; each window's gap is then filled with remainders of shorter tiers, the
last of them cut to fit, so that windows end full. Finished sequences are
dealt to step groups of about equal token counts, longest first.

A task packs its own documents in one pass: nothing is shuffled, and a task's
memory is bounded by the remainders it holds back, not by its input.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict, deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rentscope.llm.bpe import byte_symbols

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WINDOWS = (64, 128, 256, 512, 1024)
HELD_BACK = 8192  # remainders a task holds before it packs them
STEP_TOKENS = 65_536  # tokens of one step group

PIECES = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, window int, step_group long"
)


class TextEncoder:
    """Byte-level BPE ids of whole texts, each followed by an end id."""

    def __init__(self, definition: str, end: int):
        spec = json.loads(definition)
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        self.encoding = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={bytes(map(byte_of.get, token)): i for token, i in spec["model"]["vocab"].items()},
            special_tokens={token["content"]: token["id"] for token in spec["added_tokens"]},
        )
        self.second = Tokenizer.from_str(definition)
        self.second.no_truncation()
        self.second.no_padding()
        self.end = np.array([end], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids; special tokens spelled out in the text become their ids."""
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # white space too long for its regex engine
            ids = self.second.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes() + self.end


@lru_cache(maxsize=1)
def text_encoder(definition: str, end: int) -> TextEncoder:
    """The encoder, kept between the tasks of one Python worker."""
    return TextEncoder(definition, end)


class Packer:
    """Packs one task's documents; sequence ids start with the task's number."""

    def __init__(self, task: int, windows: tuple[int, ...]):
        self.windows, self.largest = sorted(windows), max(windows)
        self.next_sequence = self.next_group = task << 40
        self.waiting: dict[int, deque] = defaultdict(deque)  # remainders by length
        self.lengths = 0  # bit n is set while a remainder of n tokens waits
        self.held = 0
        self.sequences: list[tuple[int, list]] = []

    def add(self, document, ids: bytes) -> None:
        """Take in one document: whole windows at once, the remainder later."""
        tokens = len(ids) // 4
        whole = tokens - tokens % self.largest
        for start in range(0, whole, self.largest):
            self.sequences.append((self.largest, [(document, tokens, start, ids[4 * start : 4 * (start + self.largest)])]))
        if whole < tokens:
            self.hold((document, tokens, whole, ids[4 * whole :]))

    def hold(self, piece: tuple) -> None:
        length = len(piece[3]) // 4
        self.waiting[length].append(piece)
        self.lengths |= 1 << length
        self.held += 1

    def take(self, length: int) -> tuple:
        piece = self.waiting[length].popleft()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        self.held -= 1
        return piece

    def cut(self, length: int, keep: int) -> tuple:
        """The first `keep` tokens of a waiting remainder; the rest waits on."""
        document, tokens, start, ids = self.take(length)
        self.hold((document, tokens, start + keep, ids[4 * keep :]))
        return document, tokens, start, ids[: 4 * keep]

    def fill(self) -> None:
        """Close windows, longest remainder first, until none can be filled."""
        waiting_tokens = sum(length * len(pieces) for length, pieces in self.waiting.items())
        while self.lengths:
            longest = self.lengths.bit_length() - 1
            window = next(w for w in self.windows if w >= longest)
            while window > waiting_tokens:  # at the very end: windows that can still be filled
                window //= 2
            gap, pieces = window, []
            waiting_tokens -= window
            while gap:
                fitting = self.lengths & ((2 << gap) - 1)
                if fitting:
                    pieces.append(self.take(fitting.bit_length() - 1))
                else:  # every remainder is too long: cut the shortest
                    pieces.append(self.cut((self.lengths & -self.lengths).bit_length() - 1, gap))
                gap -= len(pieces[-1][3]) // 4
            self.sequences.append((window, pieces))

    def finished(self) -> list[tuple]:
        """Rows of all closed sequences, dealt to step groups of like size."""
        total = sum(window for window, _ in self.sequences)
        groups = [(0, self.next_group + n) for n in range(max(1, round(total / STEP_TOKENS)))]
        self.next_group += len(groups)
        rows = []
        for window, pieces in sorted(self.sequences, key=lambda s: -s[0]):
            load, group = groups[0]
            heapq.heapreplace(groups, (load + window, group))
            offset = 0
            for document, tokens, start, ids in pieces:
                length = len(ids) // 4
                rows.append((document, start, length, ids, tokens, self.next_sequence, offset, window, group))
                offset += length
            self.next_sequence += 1
        self.sequences = []
        return rows


def pack_documents(
    documents: DataFrame, key: str, text: str, tokenizer: str, end: int = 0, windows: tuple[int, ...] = WINDOWS
) -> DataFrame:
    """Token sequences for training: one row per piece of a document.

    Each document is its token ids under the `tokenizers` definition at path
    `tokenizer`, then the id `end`. A row gives the document's `key`, the
    piece's `start` and `length` in it, its `ids` (little-endian unsigned
    32-bit), `doc_tokens`, and its place: `sequence_id`, `offset`, the
    sequence's `window` and its `step_group`. Windows are powers of two and
    always full, so nothing is padded; the last few tokens of a task may make
    sequences shorter than the smallest window.

    A null or empty text is the end id alone. Repeated or null keys are packed
    as rows of their own. Other columns are left out. No rows, no sequences.
    """
    if any(window & (window - 1) for window in windows):
        raise ValueError("windows must be powers of two")
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    names = [key, *(column.split()[0] for column in PIECES.split(", "))]

    def run(batches):
        encoder = text_encoder(definition.value, end)
        packer = Packer(TaskContext.get().partitionId(), windows)
        kinds = None

        def rows_out():
            rows = packer.finished()
            for at in range(0, len(rows), 4096):
                columns = list(zip(*rows[at : at + 4096]))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            kinds = [batch.column(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for document, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(document, encoder.encode(value or ""))
                if packer.held >= HELD_BACK:
                    packer.fill()
                if len(packer.sequences) >= 4096:
                    yield from rows_out()
        packer.fill()
        if packer.sequences:
            yield from rows_out()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PIECES}")
