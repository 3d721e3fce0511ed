"""Collocations of every language, mined by best-first growth with score bounds.

A phrase scores by how much more often its words meet than chance would have
them. Cut after its first k words, it scores 1000 * a * n / (l * r), where a,
l and r count the phrase and its two parts and n all words; the lowest cut
decides. No part is rarer than the phrase, so no phrase that begins or ends
with a word w can score above 1000 * n / f(w). Common words have low bounds.

Growth therefore begins with the words of the highest bounds. Their phrases
are grown word by word, each length only from phrases that are frequent
themselves. The lowest score of the best phrases found so far then tells which
of the remaining words could still matter: those are opened in a second round,
and the others never. After it the best phrases are settled, ties included.

Tasks count phrases with exact keys; Spark adds the counts up. A bitmap of
fixed size tells tasks which shorter phrases are frequent. Its errors let some
rare phrases be counted for nothing, and never hide a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = 1 << 20  # bytes of text that a task counts together
SLOT_BITS = 26  # the bitmap of frequent phrases has this many bits in its addresses
OPEN_SHARE = 1000  # words above one thousandth of a language's words wait for the second round
MOST_WAITING = 100_000  # no more words than this can wait, over all languages

# Pieces end at punctuation and line ends; only A to Z are folded.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDING = bytes.maketrans(
    PIECE_ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * len(PIECE_ENDS) + b" abcdefghijklmnopqrstuvwxyz"
)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of phrase codes

COUNTS = "lang string, phrase string, times long, code long"


class Growth(NamedTuple):
    """What the tasks of one counting job need to know."""

    lengths: tuple[int, ...]  # words of the phrases to count
    turn: int  # the round: 1 or 2
    opens: dict[str, dict[bytes, int]]  # words that open later than in round 1, by language
    frequent: dict[int, tuple[int, np.ndarray]]  # by length: rounds counted so far, bitmap of frequent phrases


def slots(codes: np.ndarray) -> np.ndarray:
    """Places in the bitmap, from 0."""
    return (codes * STEP) >> np.uint64(64 - SLOT_BITS)


def marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = slots(codes)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def count_phrases(growth: Growth, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Phrases in some texts of one language, with counts and codes.

    Counted are phrases whose first or last word opens in this round, and
    whose shorter parts are frequent as far as they have been counted.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"."]  # the end of a piece is number 0
    found = b".".join(texts).translate(FOLDING).replace(b".", b" . ").split()
    ids = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    del found
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in numbers), np.uint64, len(numbers))
    words = pa.array(list(numbers), pa.string())
    if growth.lengths == (1,):
        yield rows(lang, words[1:], np.bincount(ids, minlength=len(numbers))[1:], hashes[1:])
        return

    later = growth.opens.get(lang, {})
    opening = np.fromiter((later.get(word, 1) for word in numbers), np.int8, len(numbers))[ids]
    codes, inside, known = hashes[ids], ids > 0, {}
    for length in range(1, max(growth.lengths) + 1):
        if length > len(ids):
            return
        starts = len(ids) - length + 1
        if length > 1:
            codes = codes[:-1] * STEP + hashes[ids[length - 1 :]]
            inside = inside[:-1] & (ids[length - 1 :] > 0)
        opened = np.minimum(opening[:starts], opening[length - 1 :])
        if length in growth.lengths:
            part, usable = max(known.items())
            chosen = inside & (opened == growth.turn)
            for at in range(length - part + 1):
                chosen &= usable[at : at + starts]
            places = np.flatnonzero(chosen)
            if len(places):
                places, times = distinct_phrases(ids, places, length, len(numbers))
                each = [words.take(pa.array(ids[places + at])) for at in range(length)]
                yield rows(lang, pc.binary_join_element_wise(*each, " "), times, codes[places])
        if length in growth.frequent:
            turns, bits = growth.frequent[length]
            known[length] = marked(bits, codes) | (opened > turns)


def distinct_phrases(ids: np.ndarray, places: np.ndarray, length: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase among those that begin at `places`, and how many there are."""
    keys = ids[places]
    for at in range(1, length):
        keys = keys * words + ids[places + at]
        if at < length - 1:
            keys = np.unique(keys, return_inverse=True)[1]
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    return places[first], times


def rows(lang: str, phrases: pa.Array, times: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(phrases)), phrases, pa.array(times, pa.int64()), pa.array(codes.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "times", "code"])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, about a megabyte at a time."""
    waiting, size = defaultdict(list), defaultdict(int)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
        waiting[lang].append(text)
        size[lang] += len(text)
        if size[lang] >= SLICE:
            yield lang, waiting.pop(lang)
            del size[lang]
    yield from waiting.items()


def frequent_phrases(texts: DataFrame, growth: Growth, least: int, path: str) -> DataFrame:
    """Count phrases in all texts, and keep those with `least` occurrences at `path`."""
    shared = texts.sparkSession.sparkContext.broadcast(growth)

    def run(batches):
        growth = shared.value
        for batch in batches:
            for lang, part in slices(batch):
                if growth.turn == 1 or lang in growth.opens:
                    yield from count_phrases(growth, lang, part)

    counted = texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"), F.max("code").alias("code"))
    counted.where(F.col("times") >= least).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the slot of every phrase; its size is fixed by SLOT_BITS."""
    spark, bucket = phrases.sparkSession, 32768
    place = phrases.select("code").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(slots(b.column(0).to_numpy().view(np.uint64)).astype(np.int64))], ["slot"])
            for b in batches
        ),
        "slot long",
    )
    set_bits = place.groupBy(F.expr(f"slot div {bucket}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("slot") % bucket).alias("bits")
    )
    bits = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    for row in set_bits.collect():
        at = row.bucket * bucket // 8
        bits[at : at + bucket // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def scored(phrases: DataFrame, words: DataFrame, sizes: DataFrame, waiting: DataFrame, limit: int) -> DataFrame:
    """The best phrases of every language among those whose two ends are open."""
    counts = words.select("lang", "phrase", "times").union(phrases.select("lang", "phrase", "times"))
    candidates = phrases.select("lang", "phrase", F.col("times").alias("a"))
    closed = F.broadcast(waiting.select("lang", F.col("phrase").alias("end")))
    for side in (1, -1):
        ends = candidates.withColumn("end", F.substring_index("phrase", " ", side))
        candidates = ends.join(closed, ["lang", "end"], "left_anti").drop("end")
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
        .join(sizes, "lang")
    )
    # Products of counts may pass 64 bits; decimals hold them exactly.
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    lowest = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    # Longer phrases that are as frequent contain one that is a single word longer.
    longer = phrases.where(F.size(F.split("phrase", " ")) > 2)
    parts = F.array(
        F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"),
        F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"),
    )
    covers = longer.select("lang", F.explode(parts).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("cover"))
    surviving = lowest.join(covers, ["lang", "phrase"], "left").where("cover is null or cover < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        surviving.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= limit)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.col("cut.k").alias("cut"))
    )


def top_collocations(
    texts: DataFrame, lang: str, text: str, folder: str, limit: int = 2000, longest: int = 5, least: int = 100
) -> DataFrame:
    """The `limit` best phrases of two to `longest` words in every language.

    Returns lang, rank, phrase, its count `a`, the counts `l` and `r` of its
    two parts at the lowest-scoring `cut`, the language's words `n`, and the
    score. Only phrases with `least` occurrences count, and none that always
    stands inside the same longer phrase. Ties go to the more frequent phrase,
    then to the first in byte order. Counts are kept under `folder`, a new
    folder that all machines share.

    A null language is `und`; a null or empty text has no words; repeated rows
    count each time; other columns are ignored. Without texts there are no rows.
    """
    spark = texts.sparkSession
    texts = texts.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    all_words = frequent_phrases(texts, Growth((1,), 1, {}, {}), 1, f"{folder}/words")
    sizes = all_words.groupBy("lang").agg(F.sum("times").alias("n"))
    total = all_words.agg(F.sum("times")).first()[0] or 0
    words = all_words.where(F.col("times") >= least)
    # Fewer than MOST_WAITING words can each exceed that fraction of all words.
    common = (
        words.join(sizes, "lang")
        .where((F.col("times") * OPEN_SHARE > F.col("n")) & (F.col("times") * MOST_WAITING > total))
        .select("lang", "phrase", F.expr("1000 * n div times").alias("bound"))
    )
    # Phrases counted so far, by length; words are all counted from the start.
    frequent = {1: (2, words)}
    counted = []

    def grow(turn: int, opens: dict, steps: list[tuple[int, ...]]) -> DataFrame:
        for step in steps:
            lengths = tuple(length for length in step if length <= longest)
            if lengths:
                shorter = {n: (turns, bitmap(found)) for n, (turns, found) in frequent.items() if lengths[0] - 1 <= n < lengths[-1]}
                path = f"{folder}/phrases-{turn}-{lengths[0]}"
                counted.append(frequent_phrases(texts, Growth(lengths, turn, opens, shorter), least, path))
                for length in lengths:
                    earlier = frequent.get(length)
                    frequent[length] = turn, earlier[1].union(counted[-1]) if earlier else counted[-1]
        return reduce(DataFrame.union, counted)

    # Longer phrases are few once triples are known, and so are those between common words.
    longer = tuple(range(4, longest + 1))
    waiting = defaultdict(dict)
    for row in common.collect():
        waiting[row.lang][row.phrase.encode()] = 2
    phrases = grow(1, waiting, [(2,), (3,), longer])
    if not waiting:
        return scored(phrases, words, sizes, common, limit)

    # A word whose bound is below the score at the limit can't change the result.
    scored(phrases, words, sizes, common, limit).where(F.col("rank") == limit).select("lang", "score").write.parquet(f"{folder}/reached")
    bounds = common.join(spark.read.parquet(f"{folder}/reached"), "lang", "left")
    closed = bounds.where("bound < score")
    for row in closed.collect():
        waiting[row.lang][row.phrase.encode()] = 3
    reopened = {name: later for name, later in waiting.items() if 2 in later.values()}
    if reopened:
        phrases = grow(2, reopened, [(2, 3), longer])
    return scored(phrases, words, sizes, closed, limit)

