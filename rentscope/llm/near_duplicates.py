"""Joining documents whose word n-gram sets are similar, by MinHash bands.

Documents with equal sets form one class and are compared once. Classes that
agree in a band meet in a bucket. Each is first verified against its bucket's
least member only, which already joins most groups of copies; where a bucket
still holds several groups, its members are verified against each other.
Links are then counted inside the groups found. Members are compared in blocks
that hold a bounded number of them, so no group is gathered in one task and no
pair is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import WordCache, map_slices
from rentscope.session import shared_folder

BLOCK = 400  # classes of one group on either side of a comparison
COLUMNS = 4096  # n-grams compared at a time

hash_word = WordCache(lambda word: xxhash.xxh3_64_digest(word)[::-1])


def band_shape(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the given chance.

    More rows let fewer dissimilar pairs meet, but need more bands. The most
    rows are taken that keep within the number of hashes.
    """
    shapes = []
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= hashes:
            shapes.append((bands, rows))
    return max(shapes, key=lambda shape: shape[1])


def ngrams(text: str, size: int) -> np.ndarray:
    """Hashes of the distinct word n-grams; a shorter text is one n-gram."""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.frombuffer(b"".join(map(hash_word.__getitem__, words)), "<u8")
    size = min(size, len(hashes)) or 1
    mixed = np.zeros(len(hashes) - size + 1 if len(hashes) else 0, np.uint64)
    for at in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(mixed)]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sign(texts: DataFrame, key: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """Each text's `key`, its n-gram set's hash as `class`, and its `bands`; without words both are null."""
    numbers = np.random.default_rng(7)
    factors = numbers.integers(1, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    kind = texts.schema[key].dataType.simpleString()

    def signature(grams: np.ndarray) -> np.ndarray:
        least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), COLUMNS):
            least = np.minimum(least, (grams[at : at + COLUMNS] * factors).min(axis=1))
        return least

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            classes, signatures = [], []
            for value in batch.column(1).to_pylist():
                grams = ngrams(value or "", size)
                if not len(grams):
                    classes.append(None)
                    signatures.append(None)
                    continue
                classes.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63)
                least = signature(grams).reshape(bands, rows)
                signatures.append([xxhash.xxh3_64_intdigest(band.tobytes(), at) - 2**63 for at, band in enumerate(least)])
            columns = [batch.column(0), pa.array(classes, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["key", "class", "bands"])

        return step

    return map_slices(texts.select(key, text), start, f"key {kind}, class long, bands array<long>")


def gram_sets(texts: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of `text`, packed and sorted, by `class`."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = [ngrams(value or "", size).tobytes() for value in batch.column(0).to_pylist()]
            classes = [xxhash.xxh3_64_intdigest(grams) - 2**63 for grams in packed]
            return pa.RecordBatch.from_arrays([pa.array(classes, pa.int64()), pa.array(packed, pa.binary())], ["class", "grams"])

        return step

    return map_slices(texts.select("text"), start, "class long, grams binary")


def similar(shared, one, other, threshold: float):
    """Whether sets of sizes `one` and `other` with `shared` members reach the threshold."""
    return shared >= threshold * (one + other - shared) - 1e-9


def verified(pairs: DataFrame, threshold: float) -> DataFrame:
    """Those pairs of `one` and `other` whose `grams` and `other_grams` are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(left.as_py(), "u8"), np.frombuffer(right.as_py(), "u8")
                shared = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(similar(shared, len(left), len(right), threshold))
            yield batch.select(["one", "other"]).filter(pa.array(kept, pa.bool_()))

    return pairs.select("one", "other", "grams", "other_grams").mapInArrow(run, "one long, other long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[part], column[part] - low] = 1
        shared += table @ table.T
    return shared


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all classes of each `group` with each other, block by block.

    `members` has `group`, `class`, `documents` and `grams`. For each class and
    block comparison the result has the `links` to documents of similar
    classes and `root`, the least class it is joined to there.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("class", F.lit(1)), F.col("blocks")).cast("int"))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "class", "documents", "grams"
    )

    def run(table: pa.Table) -> pa.Table:
        classes, documents = table["class"].to_numpy(), table["documents"].to_numpy()
        sets = [np.frombuffer(grams, "u8") for grams in table["grams"].to_pylist()]
        lengths, block = np.array([len(grams) for grams in sets]), table["block"].to_numpy()
        linked = similar(shared_counts(sets), lengths[:, None], lengths[None, :], threshold)
        np.fill_diagonal(linked, False)
        if table["low"][0] != table["high"][0]:
            linked &= block[:, None] != block[None, :]  # each block is compared with itself elsewhere
        root = classes.copy()
        while True:
            nearest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (nearest == root).all():
                break
            root = nearest
        return pa.table({"class": classes, "links": (linked @ documents).astype(np.int64), "root": root})

    return met.groupBy("group", "low", "high").applyInArrow(run, "class long, links long, root long")


def connected(edges: DataFrame) -> DataFrame:
    """The least node that each node of `one`-`other` edges is connected to: `class` and `group`.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    least of them, until every group is a star. Rounds are checkpointed.
    """

    def least_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("one").agg(F.min("other").alias("least"))

    ordered = edges.select(F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other"))
    stars, before = ordered.distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select("other", "one"))
        least = least_neighbour(both).select("one", F.least("one", "least").alias("least"))
        larger = both.where("other > one").join(least, "one").select(F.col("other").alias("one"), F.col("least").alias("other")).distinct()
        least = least_neighbour(larger)
        smaller = larger.join(least, "one").where("other > least").select(F.col("other").alias("one"), F.col("least").alias("other"))
        stars = smaller.union(least).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("one", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("one").alias("class"), F.col("other").alias("group"))
        before = now


def near_duplicates(
    documents: DataFrame, key: str, text: str, size: int = 5, threshold: float = 0.8, recall: float = 0.999, hashes: int = 144
) -> DataFrame:
    """Groups of documents whose sets of word n-grams have a Jaccard similarity of `threshold` or more.

    One row per document: `key`, `class_id` (the least key of all documents
    that links connect it with, its own included) and `n_links` (how many other
    documents are as similar to it as the threshold asks). `recall` is the
    chance that a pair right at the threshold meets; copies always do.

    Words are split at ASCII white space. A text of fewer than `size` words is
    one n-gram; a null text or one without words is like no other. Rows without
    a key are left out, repeated ones are documents of their own. Other columns
    are ignored.
    """
    shared_folder(documents.sparkSession)
    bands, rows = band_shape(threshold, recall, hashes)
    keyed = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    signed = sign(keyed, "key", "text", size, bands, rows).checkpoint()
    classes = signed.where("class is not null").groupBy("class").agg(F.min("key").alias("least_key"), F.count("*").alias("documents"))

    # A bucket's least class stands for it until the others have been verified.
    banded = signed.where("class is not null").select("class", F.explode("bands").alias("bucket")).distinct()
    buckets = banded.groupBy("bucket").agg(F.min("class").alias("least"), F.count("*").alias("classes")).where("classes > 1")
    met = banded.join(buckets.select("bucket", "least"), "bucket").checkpoint()
    edges = met.where("class > least").select(F.col("class").alias("one"), F.col("least").alias("other")).distinct()

    wanted = met.select("class").distinct().join(classes, "class").select(F.col("least_key").alias("key")).distinct()
    sets = gram_sets(keyed.join(wanted, "key", "left_semi"), size).dropDuplicates(["class"]).checkpoint()
    one = sets.select(F.col("class").alias("one"), "grams")
    other = sets.select(F.col("class").alias("other"), F.col("grams").alias("other_grams"))
    links = verified(edges.join(one, "one").join(other, "other"), threshold)
    groups = connected(links)

    # Buckets whose classes are not all in one group yet.
    grouped = met.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    split = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_members = met.join(split, "bucket", "left_semi").select(F.col("bucket").alias("group"), "class", F.lit(1).cast("long").alias("documents"))
    found = compare_groups(open_members.join(sets, "class"), threshold).where("root < class")
    groups = connected(found.select(F.col("class").alias("one"), F.col("root").alias("other")).union(groups)).distinct()

    members = groups.union(groups.select("group", "group")).distinct()
    inside = compare_groups(members.join(classes, "class").join(sets, "class"), threshold).groupBy("class").agg(F.sum("links").alias("links"))
    told = (
        classes.join(members, "class", "left")
        .withColumn("group", F.coalesce("group", "class"))
        .join(inside, "class", "left")
        .select("class", "group", "least_key", (F.coalesce("links", F.lit(0)) + F.col("documents") - 1).alias("n_links"))
    )
    leaders = told.groupBy("group").agg(F.min("least_key").alias("class_id"))
    described = told.join(leaders, "group").select("class", "class_id", "n_links")
    return signed.select("key", "class").join(described, "class", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def first_of_each_group(documents: DataFrame, key: str, text: str, **limits) -> DataFrame:
    """One document of each group of near copies, with all its columns; see `near_duplicates`.

    The document with the least key stays. Rows without a key go, and of rows
    with the same key one stays.
    """
    groups = near_duplicates(documents, key, text, **limits)
    kept = groups.where(F.col(key) == F.col("class_id")).select(key)
    return documents.join(kept, key, "left_semi").dropDuplicates([key]).select(documents.columns)
