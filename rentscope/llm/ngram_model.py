"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Training counts word sequences inside tasks, ships them as packed blocks by
the hash of their context, the words before the last, and merges them by hash
range. Each merge hands on the sequences without their first word, down to
single words. Each range becomes files of sorted hash arrays for every
length, in a folder that all workers share. Scoring tasks map these files into
memory and search them in batches, so a worker's own memory does not grow with
the model.

A text is its words, lower-cased in ASCII and split at ASCII white space, and
then one end mark. Start marks fill the first words' contexts. Shorter
sequences count the distinct words before them; those that begin with a start
mark have no other word before them and keep their occurrences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import WordCache, map_slices

TASK_TOKENS = 3_000_000  # tokens a task counts before it ships its sequences
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no bit of the first word is lost

hash_word = WordCache(lambda word: xxhash.xxh3_64_digest(word)[::-1])
START, END = (xxhash.xxh3_64_digest(mark)[::-1] for mark in (b" start", b" end"))  # no word has a space


class Model(NamedTuple):
    """Where the arrays lie, and the figures that hold for the whole model."""

    folder: str
    shards: int
    order: int  # words in the longest sequences
    tokens: int
    words: int
    pairs: int
    discounts: tuple[tuple[float, float, float], ...]  # for single words, pairs and so on
    unseen: float  # share of the word distribution spread evenly over all words


def text_hashes(text: str) -> bytes:
    """Hashes of a text's words, eight bytes each."""
    return b"".join(map(hash_word.__getitem__, text.encode("utf-8", "surrogatepass").lower().split()))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each word pair."""
    mixed = (first ^ (first >> np.uint64(29))) * MIX + second
    return mixed ^ (mixed >> np.uint64(32))


def sequence_keys(words: np.ndarray) -> np.ndarray:
    """One hash for each column of words."""
    return reduce(pair_keys, words)


def context_keys(words: np.ndarray) -> np.ndarray:
    """One hash for all but the last word of each column; a single word stands for itself."""
    return sequence_keys(words[:-1] if len(words) > 1 else words)


def borders(shards: int) -> np.ndarray:
    """The least hash of every shard but the first."""
    return np.array([(n << 64) // shards for n in range(1, shards)], np.uint64)


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """The places of the keys in ascending order.

    Sorting numbers is several times faster than sorting their places, so each
    place takes the low bits of its key. Keys that differ in those bits alone
    are few among hashes and are put right afterwards.
    """
    bits = np.uint64(len(keys).bit_length())
    packed = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    leading, found = packed >> bits, keys[order]
    for prefix in np.unique(leading[:-1][found[1:] < found[:-1]]):
        low, high = np.searchsorted(leading, prefix, "left"), np.searchsorted(leading, prefix, "right")
        order[low:high] = order[low:high][np.argsort(keys[order[low:high]], kind="stable")]
    return order


def first_places(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct key of an ordered array begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of one of each, and every key's number among them."""
    order = sorting_order(keys)
    ordered = keys[order]
    first = first_places(ordered)
    number = np.empty(len(keys), np.int64)
    number[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    return ordered[first], order[first], number


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of one column of each, and their summed counts."""
    order = sorting_order(keys)
    keys = keys[order]
    first = first_places(keys)
    sums = np.add.reduceat(counts[:, order], first, axis=1, dtype=counts.dtype) if len(keys) else counts
    return keys[first], order[first], sums


def squeezed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; all first bytes come first, then all second ones and so on."""
    planes = [array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T.tobytes() for array in arrays]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def shipping_order(shard_of: np.ndarray, numbers: np.ndarray, names: int) -> np.ndarray:
    """Places by shard and then by the numbers of the first words, as far as 64 bits tell them apart."""
    place_bits, name_bits = len(shard_of).bit_length(), names.bit_length()
    key, free = shard_of.astype(np.uint64), 64 - place_bits - int(shard_of.max(initial=0)).bit_length()
    for row in numbers:
        used = min(free, name_bits)
        key = (key << np.uint64(used)) | (row.astype(np.uint64) >> np.uint64(name_bits - used))
        free -= used
    packed = np.sort((key << np.uint64(place_bits)) | np.arange(len(key), dtype=np.uint64))
    return (packed & np.uint64((1 << place_bits) - 1)).astype(np.int64)


def blocks(shards: int, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Distinct sequences, one to a column, with their summed counts: one block for each shard, empty ones too.

    A block lists its distinct words once. Its sequences name them by number,
    the most frequent first, and are sorted, which leaves little to store.
    """
    _, place, counts = summed(sequence_keys(words), counts)
    words = words[:, place]
    shard_of = np.searchsorted(borders(shards), context_keys(words), "right")
    names, _, numbers = grouped(words.reshape(-1))
    frequent = np.argsort(-np.bincount(numbers, minlength=len(names)))
    rank = np.empty(len(names), np.uint32)
    rank[frequent] = np.arange(len(names))
    numbers, names = rank[numbers].reshape(words.shape), names[frequent]
    order = shipping_order(shard_of, numbers[:2], len(names))
    numbers, counts = numbers[:, order], counts[:, order]
    cuts = np.searchsorted(shard_of[order], np.arange(shards + 1))
    for shard, (low, high) in enumerate(zip(cuts, cuts[1:])):
        used = np.zeros(len(names), bool)
        used[numbers[:, low:high]] = True
        local = (np.cumsum(used, dtype=np.uint32) - np.uint32(1))[numbers[:, low:high]]
        sizes = np.array([used.sum(), high - low], np.int64)
        yield shard, sizes.tobytes() + squeezed(names[used], local, counts[:, low:high])


def unpacked(block: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's sequences of `length` words, one to a column, and their two counts."""
    distinct, columns = np.frombuffer(block[:16], np.int64).tolist()
    sizes = [(distinct, 8), (length * columns, 4), (2 * columns, 8)]
    data = pa.decompress(block[16:], sum(size * width for size, width in sizes), "zstd", asbytes=True)
    arrays, at = [], 0
    for size, width in sizes:
        planes = np.frombuffer(data[at : at + size * width], np.uint8).reshape(width, size)
        arrays.append(planes.T.reshape(-1).view(f"u{width}"))
        at += size * width
    names, numbers, counts = arrays
    return names[numbers].reshape(length, columns), counts.reshape(2, columns)


def write_table(folder: str, name: str, keys: np.ndarray, figures: np.ndarray) -> None:
    """Write a sorted hash array with each key's column of `figures`, whole or not at all.

    The leading bits of a key are its place in a directory, so only the next 32
    are stored. Few figures differ, so each key has the number of its own.
    """
    mixed = keys * MIX
    order = sorting_order(mixed)
    mixed, figures = mixed[order], figures[:, order]
    bits = max(1, (len(keys) // 64).bit_length())
    directory = np.searchsorted(mixed >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64)).astype(np.uint32)
    _, place, number = grouped(sequence_keys(figures))
    arrays = [
        directory,
        (mixed >> np.uint64(32 - bits)).astype(np.uint32),
        number.astype(np.min_scalar_type(len(place))),
        *figures[:, place],
    ]
    path = os.path.join(folder, name)
    draft = f"{path}.{uuid.uuid4().hex}"  # a repeated task is harmless
    with open(draft, "wb") as file:
        file.write(np.array([len(arrays), *(size for array in arrays for size in (len(array), array.itemsize))], np.int64).tobytes())
        for array in arrays:
            file.write(array.tobytes())
            file.write(bytes(-array.nbytes % 8))
    os.replace(draft, path)


@lru_cache(maxsize=700)
def open_table(folder: str, name: str) -> list[np.ndarray]:
    """Map a table's arrays into memory; a missing file is an error."""
    whole = np.memmap(os.path.join(folder, name), np.uint8, "r")
    count = int(whole[:8].view(np.int64)[0])
    at, arrays = 8 + 16 * count, []
    for length, width in whole[8:at].view(np.int64).reshape(count, 2).tolist():
        arrays.append(whole[at : at + length * width].view(f"u{width}"))
        at += length * width + -length * width % 8
    return arrays


def look_up(table: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The figures of each key, in a column; 0 where missing."""
    directory, rest, number, *figures = table
    found = np.zeros((len(figures), len(keys)))
    if not len(rest):
        return found
    bits, mixed = (len(directory) - 1).bit_length() - 1, keys * MIX
    bucket, wanted = (mixed >> np.uint64(64 - bits)).astype(np.int64), (mixed >> np.uint64(32 - bits)).astype(np.uint32)
    low, end = directory[bucket].astype(np.int64), directory[bucket + 1].astype(np.int64)
    high = end
    while (between := low < high).any():
        middle = (low + high) // 2
        less = between & (rest[np.minimum(middle, len(rest) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(between & ~less, middle, high)
    at = np.minimum(low, len(rest) - 1)
    hit = (low < end) & (rest[at] == wanted)
    for row, figure in zip(found, figures):
        row[hit] = figure[number[at[hit]]]
    return found


def count_sequences(shards: int, order: int):
    """Sequences of `order` words of each task's texts, summed and cut into blocks by their context."""

    def ship(texts: list[bytes]) -> pa.RecordBatch:
        hashes = np.frombuffer(b"".join(START * (order - 1) + text + END for text in texts), "<u8")
        ends = np.cumsum([len(text) // 8 + order for text in texts])
        whole = np.ones(len(hashes), bool)
        for back in range(1, order):
            whole[ends - back] = False
        at = np.flatnonzero(whole)
        words = np.stack([hashes[at + n] for n in range(order)])
        numbers, packed = zip(*blocks(shards, words, np.ones((2, len(at)), np.uint64)))
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(packed, pa.binary())], ["shard", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for text in batch.column(0).slice(at, 256).to_pylist():
                    texts.append(text_hashes(text or ""))
                    held += len(texts[-1]) // 8 + 1
                if held >= TASK_TOKENS:
                    yield ship(texts)
                    texts, held = [], 0
        if texts:
            yield ship(texts)

    return run


def count_classes(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=5)[1:5].tolist()


def merge_sequences(folder: str, shards: int, order: int, length: int):
    """Write one range's sequences of `length` words and hand on those without their first word.

    A block's counts are the one that the model uses and the occurrences in the
    texts. The figures of all ranges meet in a group of their own: four count
    classes for each length, then words, pairs and tokens.
    """

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            figures, rows = np.sum(table["figures"].to_pylist(), axis=0), []
        else:
            figures, rows = np.zeros(4 * order + 3, np.int64), []
            words, counts = (np.hstack(part) for part in zip(*(unpacked(block, length) for block in table["block"].to_pylist())))
            keys, place, (counts, occurrences) = summed(sequence_keys(words), counts)
            words = words[:, place]
            if length == 1:
                write_table(folder, f"words-{shard:05}", keys, np.stack([counts, occurrences]))
                figures[-3:] = len(keys), counts.sum(), occurrences.sum()
            else:
                counts = np.where(words[0] == np.frombuffer(START, "<u8"), occurrences, counts)
                contexts, _, context = grouped(context_keys(words))
                sums = [np.bincount(context, counts, len(contexts))]
                sums += [np.bincount(context[chosen], minlength=len(contexts)) for chosen in (counts == 1, counts == 2, counts > 2)]
                write_table(folder, f"sequences-{length}-{shard:05}", keys, counts[None])
                write_table(folder, f"contexts-{length}-{shard:05}", contexts, np.stack(sums).astype(np.uint64))
                rows = [(*row, None) for row in blocks(shards, words[1:], np.stack([np.ones_like(occurrences), occurrences]))]
            figures[4 * length - 4 : 4 * length] = count_classes(counts)
        rows.append((-1, None, figures.tolist()))
        kinds = [pa.int32(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["shard", "block", "figures"])

    return run


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    if not all((ones, twos, threes, fours)):
        return 0.5, 1.0, 1.5  # too few counts to estimate from
    share = ones / (ones + 2 * twos)
    estimates = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
    return tuple(min(max(value, 0.1), n) for n, value in enumerate(estimates, 1))


def train(texts: DataFrame, text: str, folder: str, shards: int, order: int = 3) -> Model:
    """Count the texts into `folder`, an empty folder mounted on every machine.

    The model looks at `order` words at a time, two at least. `shards` is the
    number of hash ranges; raise it with the corpus, as one task merges one
    range. Null texts count as empty. Without rows the model gives every word
    the same chance.
    """
    if order < 2:
        raise ValueError("the model needs sequences of two words at least")
    os.makedirs(folder, exist_ok=True)
    merged = texts.select(text).mapInArrow(count_sequences(shards, order), "shard int, block binary")
    for length in range(order, 0, -1):
        merged = merged.groupBy("shard").applyInArrow(
            merge_sequences(folder, shards, order, length), "shard int, block binary, figures array<long>"
        )
    sums = merged.agg(*(F.sum(F.col("figures")[n]).alias(f"sum_{n}") for n in range(4 * order + 3))).first()
    *classes, words, pairs, tokens = (value or 0 for value in sums)
    off = tuple(discounts(*classes[at : at + 4]) for at in range(0, 4 * order, 4))
    ones, twos = classes[:2]
    taken = ones * off[0][0] + twos * off[0][1] + (words - ones - twos) * off[0][2]
    return Model(folder, shards, order, tokens, words, pairs, off, taken / pairs if pairs else 1.0)


def search(model: Model, keys: np.ndarray, homes: np.ndarray, table: str, figures: int) -> np.ndarray:
    """The `figures` that a table has for each key, looked up in the shard of the key's context in `homes`."""
    found = np.zeros((figures, len(keys)))
    if not model.tokens:
        return found  # nothing was written
    shard_of = np.searchsorted(borders(model.shards), homes, "right")
    order = np.argsort(shard_of, kind="stable")
    cuts = np.searchsorted(shard_of[order], np.arange(model.shards + 1))
    for shard in np.unique(shard_of).tolist():
        rows = order[cuts[shard] : cuts[shard + 1]]
        found[:, rows] = look_up(open_table(model.folder, f"{table}-{shard:05}"), keys[rows])
    return found


def taken_off(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    """The discount of each count; none for zero."""
    return np.array([0.0, *off])[np.minimum(counts, 3).astype(np.int64)]


def score_hashes(model: Model, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each text: tokens, known tokens, and both models' log10 probabilities."""
    lengths = np.array([len(text) // 8 + 1 for text in texts])
    hashes = np.frombuffer(b"".join(START * (model.order - 1) + text + END for text in texts), "<u8")
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * (model.order - 1), lengths)
    sequences = np.stack([hashes[at - back] for back in range(model.order - 1, -1, -1)])

    words, _, word = grouped(sequences[-1])
    before, known = search(model, words, words, "words", 2)
    chance = np.full(len(words), model.unseen / (model.words + 1))
    if model.pairs:
        chance = chance + (before - taken_off(before, model.discounts[0])) / model.pairs
    probability = chance[word]

    for length, off in enumerate(model.discounts[1:], 2):
        homes = context_keys(sequences[-length:])
        contexts, _, context = grouped(homes)
        total, *classes = search(model, contexts, contexts, f"contexts-{length}", 4)
        left = sum(column * share for column, share in zip(classes, off))
        keys, place, sequence = grouped(sequence_keys(sequences[-length:]))
        (counts,) = search(model, keys, homes[place], f"sequences-{length}", 1)
        scale = np.where(total > 0, total, 1)
        share = np.where(total > 0, left / scale, 1.0)
        probability = (counts - taken_off(counts, off))[sequence] / scale[context] + share[context] * probability

    base = np.log10((known + 0.5) / (model.tokens + 0.5 * (model.words + 1)))[word]
    return (
        lengths,
        np.add.reduceat((known[word] > 0).astype(np.int64), starts),
        np.add.reduceat(base, starts),
        np.add.reduceat(np.log10(probability), starts),
    )


def score(texts: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """Log10 probability of every text under the model.

    Columns: `key`, `n_tokens`, `n_known` (tokens seen in training),
    `base_score` (words alone, half a count added to each) and `score`.
    A null text counts as empty and is its end mark alone. Repeated and null
    keys are kept row by row; other columns are left out.
    """
    names, kind = [key, "n_tokens", "n_known", "base_score", "score"], texts.schema[key].dataType.simpleString()

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            figures = score_hashes(model, [text_hashes(value or "") for value in batch.column(1).to_pylist()])
            return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures)], names)

        return step

    return map_slices(
        texts.select(key, text), start, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double"
    )
