"""Removing lines that recur across a corpus, equal or a few edits apart.

Two lines within k edits of each other share at least one of k + 1 segments.
Each distinct line is indexed by its own segments, keyed with its length, and
probes the index with those of its substrings that such a segment could match.
Pairs that meet are verified with an edit distance that keeps a band of the
matrix in the bits of one integer. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import shared_folder

LINE = ["line_a", "line_b"]  # a line's hashes of 64 and 16 bits
COUNTED = "abcdefghijklmnopqrstuvwxyz ."  # characters whose counts tell different lines apart
SHARES = 8  # tasks that the places of one line are dealt to


def with_value(value: Column, use) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def banded_distance(left: Column, right: Column, edits: int) -> Column:
    """Edit distance of two arrays of characters, or more than `edits` if it exceeds that.

    `left` is no longer than `right`, and both have more than `edits` entries.
    Bit b of the band at column j stands for row j - edits + b. `up` and `down`
    mark where the distance grows or falls from one row to the next. The
    distance follows the band's lowest bit row until the last row, then that row.
    """
    both = F.struct(left.alias("left"), right.alias("right"))
    return with_value(both, lambda texts: band_walk(texts["left"], texts["right"], edits))


def band_walk(left: Column, right: Column, edits: int) -> Column:
    """The walk of `banded_distance` over two arrays that have been computed already."""
    band, edge = F.lit((1 << (2 * edits + 1)) - 1).cast("long"), 1 << (2 * edits)
    rows = F.size(left)

    def column(state: Column, j: Column) -> Column:
        up, down = state["up"], state["down"]
        equal = sum(
            (F.when(F.get(left, j - edits + b - 1) == F.get(right, j - 1), 1 << b).otherwise(0) for b in range(2 * edits + 1)),
            F.lit(0),
        ).cast("long")
        diagonal = with_value(
            equal, lambda e: ((e.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(e).bitwiseOR(down).bitwiseAND(band)
        )

        def across(same: Column) -> Column:
            """Where the distance grows and falls from the last column to this one."""
            grows = down.bitwiseOR(F.bitwise_not(same.bitwiseOR(up))).bitwiseAND(band)
            return with_value(F.struct(same.alias("same"), grows.alias("grows"), same.bitwiseAND(up).alias("falls")), following)

        def following(now: Column) -> Column:
            below = F.shiftright(now["same"], 1)
            at_last = rows - j + edits
            bit = lambda mask: F.call_function("shiftright", mask, at_last).bitwiseAND(F.lit(1))
            change = F.when(j + edits <= rows, F.when(now["same"] >= edge, 0).otherwise(1)).otherwise(
                bit(now["grows"]) - bit(now["falls"])
            )
            return F.struct(
                now["falls"].bitwiseOR(F.bitwise_not(below.bitwiseOR(now["grows"]))).bitwiseAND(band).alias("up"),
                below.bitwiseAND(now["grows"]).alias("down"),
                (state["distance"] + change).alias("distance"),
            )

        # From above three times the edits at the edge, no way leads back into reach.
        return F.when(state["distance"] > 3 * edits, state).otherwise(with_value(diagonal, across))

    before = F.struct(
        F.lit((1 << (2 * edits + 1)) - (1 << edits)).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        F.lit(edits).cast("long").alias("distance"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.size(right)), before, column, lambda state: state["distance"])


def segment_hash(edits: int) -> Column:
    """Hash of one segment of a line `shorter` characters shorter, read `shift` characters to the right.

    `wide` holds four bytes for every character, so that a substring is a plain
    copy. The last segments take the remainder of the length.
    """
    segments, length, number = edits + 1, F.col("length") - F.col("shorter"), F.col("number")
    size, short = F.expr(f"(length - shorter) div {segments}").cast("int"), segments - length % segments
    start = number * size + F.greatest(F.lit(0), number - short) + F.col("shift")
    text = F.substring("wide", 4 * start + 1, 4 * (size + F.when(number >= short, 1).otherwise(0)))
    return F.xxhash64(length, number, text)


def letter_counts(line: Column) -> Column:
    """How often each of the counted characters occurs in a line."""
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(c))) for c in COUNTED))


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of distinct lines within `edits` edits: their hashes, once in each direction.

    `lines` has the two hash columns and `line`. A probing line looks for lines
    as long as itself or shorter, at offsets that leave enough edits for the
    segments on either side. First the index and the probes are reduced to
    entries that meet at all; only those take their texts along. Lines whose
    letter counts differ too much for the edits never become a pair.
    """
    stored = [(number, 0, 0) for number in range(edits + 1)]
    probes = [
        (number, shorter, shift)
        for number in range(edits + 1)
        for shorter in range(edits + 1)
        for shift in range(max(-number, shorter - edits + number), min(number, shorter + edits - number) + 1)
        if shorter or shift  # the others are the line's own segments, which the index holds
    ]
    wide = lines.select(*LINE, F.encode("line", "UTF-32").alias("wide"))
    measured = wide.withColumn("length", (F.octet_length("wide") / 4).cast("int"))

    def entries(places: list[tuple[int, int, int]]) -> DataFrame:
        """A row for each line and place, with the segment's hash."""
        listed = F.array(*(F.struct(*(F.lit(n).alias(name) for n, name in zip(place, ("number", "shorter", "shift")))) for place in places))
        return measured.select("*", F.inline(listed)).select(*LINE, segment_hash(edits).alias("segment"))

    index, probe = entries(stored), entries(probes)

    def meeting(some: DataFrame, *others: DataFrame) -> DataFrame:
        """Those of `some` entries whose segment another line has among `others`, with text, length and letter counts."""
        here, there = (F.struct(*(f"{side}.{name}" for name in LINE)) for side in ("here", "there"))
        same = (F.col("here.segment") == F.col("there.segment")) & (here != there)
        met = reduce(DataFrame.union, [some.alias("here").join(other.alias("there"), same, "left_semi") for other in others])
        return met.distinct().join(lines, LINE).select(
            "segment", F.struct(*LINE).alias("id"), "line", F.length("line").alias("length"), letter_counts(F.col("line")).alias("counts")
        )

    shorter, longer = meeting(index, probe, index).alias("shorter"), meeting(probe, index).union(meeting(index, index)).alias("longer")
    # An edit changes at most two of the counts by one.
    differences = F.zip_with("shorter.counts", "longer.counts", lambda a, b: F.abs(a - b))
    pairs = longer.join(
        shorter,
        (F.col("shorter.segment") == F.col("longer.segment"))
        & ((F.col("shorter.length") < F.col("longer.length")) | (F.col("shorter.id") < F.col("longer.id")))
        & (F.aggregate(differences, F.lit(0), lambda total, difference: total + difference) <= 2 * edits),
    ).select(*(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("shorter", "longer") for name in ("id", "line")))
    distance = banded_distance(F.split("shorter_line", ""), F.split("longer_line", ""), edits)
    near = pairs.dropDuplicates(["shorter_id", "longer_id"]).where(distance <= edits)
    pair = lambda one, other: F.struct(F.col(one).alias("one"), F.col(other).alias("other"))
    ends = near.select(F.inline(F.array(pair("shorter_id", "longer_id"), pair("longer_id", "shorter_id"))))
    return ends.select("one.*", *(F.col(f"other.{name}").alias(f"other_{name}") for name in LINE))


def recurring_lines(
    documents: DataFrame, key: str, text: str, edits: int = 2, shortest: int = 20, long: int = 40, copies: int = 6
) -> DataFrame:
    """Lines to remove: one row for each, with `key` and the line's `position` from 0.

    A line of `long` characters or more recurs if it, or a line within `edits`
    edits of it, occurs a second time in the corpus. Shorter lines may be alike
    by chance: they recur if they and the lines near them, all shorter than
    `long`, occur more than `copies` times.

    Of the lines near each other, one that occurs before all lines near it is
    an original: its first occurrence, by key and position, stays. Recurring
    lines near an original go altogether. Any other recurring line keeps its
    first occurrence, so nothing goes unless a line within `edits` edits stays.
    Lines of fewer than `shortest` characters stay, as do null and empty texts.
    Documents that share a key are treated alike; null keys come first.
    """
    if shortest <= 2 * edits:
        raise ValueError("lines must be longer than twice the edits")
    found = documents.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    found = found.where(F.length("line") >= shortest).select(
        "key", "position", "line", F.xxhash64("line").alias(LINE[0]), F.hash("line").bitwiseAND(F.lit(0xFFFF)).alias(LINE[1])
    )
    places = found.select("key", "position", *LINE)
    seen = found.groupBy(*LINE).agg(
        F.min(F.struct("key", "position")).alias("first"), F.count("*").alias("seen"), F.max(F.length("line") >= long).alias("long")
    )
    near = similar_lines(found.groupBy(*LINE).agg(F.first("line").alias("line")), edits)
    shared_folder(documents.sparkSession)
    near = near.checkpoint()
    other = [f"other_{name}" for name in LINE]
    met = seen.join(near.select(*LINE).distinct(), LINE, "left_semi").checkpoint()
    around = (
        near.join(met.select(*(F.col(name).alias(f"other_{name}") for name in met.columns)), other)
        .join(met, LINE)
        .groupBy(*LINE)
        .agg(
            F.sum("other_seen").alias("near_seen"),
            F.max("other_long").alias("near_long"),
            F.max(F.col("other_first") < F.col("first")).alias("later"),
        )
    )
    originals = around.where("not later").select(*(F.col(name).alias(f"other_{name}") for name in LINE))
    copied = near.join(originals, other).select(*LINE).distinct().withColumn("copied", F.lit(True))
    recurring = (
        seen.join(around.join(copied, LINE, "left"), LINE, "left")
        .where(F.col("seen") + F.coalesce("near_seen", F.lit(0)) > F.when(F.col("long") | F.col("near_long"), 1).otherwise(copies))
        .select(*LINE, F.when(~(F.coalesce("later", F.lit(False)) & F.coalesce("copied", F.lit(False))), F.col("first")).alias("kept"))
    )
    # One line may hold a large share of all places: deal them to several tasks.
    dealt = places.withColumn("share", F.pmod(F.xxhash64("key", "position"), F.lit(SHARES)).cast("int"))
    recurring = recurring.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    repeats = dealt.join(recurring, [*LINE, "share"]).where(~F.struct("key", "position").eqNullSafe(F.col("kept")))
    return repeats.select(F.col("key").alias(key), "position")


def positions_by_document(documents: DataFrame, key: str, text: str, **limits) -> DataFrame:
    """The positions of each document's recurring lines: `key` and `positions`."""
    listed = recurring_lines(documents, key, text, **limits)
    return listed.groupBy(key).agg(F.array_sort(F.collect_set("position")).alias("positions"))


def drop_recurring_lines(documents: DataFrame, key: str, text: str, **limits) -> DataFrame:
    """The documents without their recurring lines; see `recurring_lines`.

    All columns and rows are kept; a document may be left with an empty text.
    """
    removed = positions_by_document(documents, key, text, **limits)
    lines = F.split(documents[text], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed["positions"])
    shorter = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    return documents.join(removed, documents[key].eqNullSafe(removed[key]), "left").select(
        *(
            F.when(removed["positions"].isNull(), documents[name]).otherwise(shorter).alias(name) if name == text else documents[name]
            for name in documents.columns
        )
    )
