"""Byte-pair encoding with a priority queue over linked symbols, and decoding.

`encode_texts` turns texts into token ids, `decode_ids` turns ids back into
the text that the vocabulary spells. Both read a tokenizer definition in the
`tokenizers` JSON format with Unicode/lower-case normalisation, a split
pattern that keeps its matches, and byte-level symbols.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rentscope.llm.batches import WordCache, map_slices


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordBpe:
    """A tokenizer whose words are encoded one by one and remembered."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or spec["decoder"]:
            raise ValueError("this tokenizer definition has steps that are not supported")
        vocabulary = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {i: text for text, i in [*vocabulary.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(split["pattern"]["Regex"])
        end = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = {b: vocabulary[c] for b, c in symbols.items()}
        self.final = {b: vocabulary[c + end] for b, c in symbols.items()}
        self.merges = {
            vocabulary[left] << 32 | vocabulary[right]: rank << 32 | vocabulary[left + right]
            for rank, (left, right) in enumerate(model["merges"], 1)
        }
        self.encoded_words = WordCache(self.encode_word)
        self.encoded_chunks = WordCache(self.encode_chunk)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one word's symbols, lowest rank first, then leftmost.

        A queue entry holds the rank, the merged id and the left symbol's
        position; it is stale when its two symbols no longer make that merge.
        """
        count, find, push = len(ids), self.merges.get, heapq.heappush
        following, previous = [*range(1, count), -1], [*range(-1, count - 1)]
        queue = []
        for at in range(count - 1):
            if found := find(ids[at] << 32 | ids[at + 1]):
                queue.append(found << 32 | at)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at, merge = entry & 0xFFFFFFFF, entry >> 32
            after = following[at]
            if ids[at] < 0 or after < 0 or find(ids[at] << 32 | ids[after]) != merge:
                continue
            merged = merge & 0xFFFFFFFF
            ids[at], ids[after] = merged, -1
            following[at] = beyond = following[after]
            if beyond >= 0:
                previous[beyond] = at
                if found := find(merged << 32 | ids[beyond]):
                    push(queue, found << 32 | at)
            before = previous[at]
            if before >= 0 and (found := find(ids[before] << 32 | merged)):
                push(queue, found << 32 | before)
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, as packed 32-bit integers."""
        data = word.encode()
        ids = self.merge([*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]])
        return pack(f"<{len(ids)}i", *ids)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a stretch of normalised text without spaces."""
        return b"".join(map(self.encoded_words.__getitem__, self.words.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Ids of a text, as packed 32-bit integers.

        No word spans a space, so the text is looked up space by space.
        White space itself is never part of a word and needs no folding.
        """
        if any(token in text for token in self.special):
            parts = self.special_pattern.split(text)
        else:
            parts = [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<i4").tobytes())
                continue
            if not part.isascii():
                # Letter by letter: a final capital sigma gets no special form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            found += map(self.encoded_chunks.__getitem__, part.lower().split(" "))
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined as a tokenizer without a decoder does."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def word_bpe(definition: str) -> WordBpe:
    """The compiled tokenizer, kept between the tasks of one Python worker."""
    return WordBpe(definition)


def list_array(packed: list[bytes]) -> pa.ListArray:
    """Arrow lists of the packed 32-bit integers of each row."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_texts(texts: DataFrame, key: str, text: str, tokenizer: str) -> DataFrame:
    """Token ids of every text: `key`, `ids` (array of int).

    `tokenizer` is the path of the definition; its content, whose size the
    vocabulary bounds, travels to the tasks. A null or empty text has no ids;
    repeated and null keys are kept row by row; other columns are left out.
    Special tokens spelled out inside a text become their own ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = texts.sparkSession.sparkContext.broadcast(file.read())
    name, kind = key, texts.schema[key].dataType.simpleString()

    def start():
        bpe = word_bpe(definition.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = [bpe.encode(value or "") for value in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), list_array(packed)], [name, "ids"])

        return step

    return map_slices(texts.select(key, text), start, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, key: str, ids: str, tokenizer: str) -> DataFrame:
    """Text of every list of ids: `key`, the ids, and `decoded`; null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())
    names, kind = [key, ids, "decoded"], encoded.schema[key].dataType.simpleString()

    def start():
        bpe = word_bpe(definition.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch.column(1).fill_null([])
            tokens, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
            texts = [bpe.decode(tokens[start:end]) for start, end in zip([0, *ends], ends)]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

        return step

    return map_slices(encoded.select(key, ids), start, f"`{key}` {kind}, `{ids}` array<int>, decoded string")
