"""Quality rules as a ledger of failure bits and measurements.

`quality_ledger` evaluates every rule once per document and stores which ones
failed as bits of one integer, next to the figures behind them. Policies are
versioned sets of rules: a verdict is a mask over the bits, and so is the
question of what a policy would keep without one of its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5  # words of a window that counts as repeated

# Each rule by its bit, with the condition under which a document fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
    "exclamations": "5 * n_exclamations > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "stuttering": "10 * n_stutters > 3 * n_words",
}
BITS = {rule: 1 << place for place, rule in enumerate(RULES)}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(BITS[rule] for rule in POLICIES[policy])


def repeated_word_count(starts: Column, following: Column) -> Column:
    """Words covered by windows that start at the sorted positions `starts`.

    `following` are the same positions without the first.
    """
    steps = F.zip_with(starts, following, lambda at, after: F.least(F.coalesce(after - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def quality_ledger(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Measurements and failed rules of every document.

    Columns: `key`, counts of words (split at ASCII white space), of their
    characters, of symbols, of lines with a word, of those equal to an earlier
    one, of words in five-word windows that occur twice or more, exclamation
    marks, capital letters and words that repeat the one before, and `failures`. A null text has no words.
    Rows with repeated or null keys are measured one by one.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: F.length(F.translate("text", characters, ""))
    split = documents.select(F.col(key).alias("key"), value.alias("text")).select(
        "key",
        "text",
        F.transform(F.array_remove(F.split("text", f"[{SPACES}]+"), ""), lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
    )
    measured = split.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        without(SPACES).cast("long").alias("word_chars"),
        (F.length("text") - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.length("text") - without("!")).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda word, at: (at > 0) & (word == F.get("words", at - 1)))).cast("long").alias("n_stutters"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.when(
            F.size("words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda at: F.xxhash64(*(F.get("words", at + n) for n in range(WINDOW))),
            ),
        ).alias("windows"),
    )
    # Only documents with a repeated window have their windows sorted, so that equal ones are neighbours.
    ordered = measured.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))),
        ),
    )
    same = lambda now, at: F.get("windows", at)["window"].eqNullSafe(now["window"])
    starts = ordered.withColumn(
        "windows",
        F.sort_array(
            F.transform(
                F.filter("windows", lambda now, at: same(now, at + 1) | (F.when(at > 0, same(now, at - 1)).otherwise(False))),
                lambda now: now["at"],
            )
        ),
    )
    repeated = F.when(
        F.size("windows") > 0, repeated_word_count(F.col("windows"), F.slice("windows", 2, F.greatest(F.size("windows") - 1, F.lit(0))))
    )
    counted = starts.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("windows")
    # A filter on the verdict must not slip below the measurements, where each mention of one would
    # compute it anew; it cannot pass a generator.
    counted = counted.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")
    failures = sum((F.when(F.expr(rule), BITS[name]).otherwise(0) for name, rule in RULES.items()), F.lit(0))
    return counted.withColumn("failures", failures.cast("long")).withColumnRenamed("key", key)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it fails.

    The ledger is first summed by its combination of bits, of which there are
    few, however many documents there are.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    combinations = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(BITS[rule]).alias("bit")) for rule in POLICIES[policy])))
    each = combinations.select("failed", "documents", rules.alias("r")).select("failed", "documents", "r.*")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return each.groupBy("rule").agg(
        count(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("fails"), count(F.col("failed") == F.col("bit")).alias("fails_alone")
    )


def passing_documents(documents: DataFrame, text: str, policy: str) -> DataFrame:
    """The documents that pass a policy, with all their columns; nothing is shuffled."""
    whole = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    return quality_ledger(whole, "document", "text").where(passes(policy)).select("document.*")
