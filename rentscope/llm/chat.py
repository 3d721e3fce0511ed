"""Formatting conversations of any known layout into one training text each.

A layout is a set of nested field paths with a declarative mapping to turns of
`role` and `text`. Each row's filled fields are hashed to a fingerprint, which
picks the mapping, so rows of several layouts may stand in one table.

In the formatted text control strings start with "<|". The same two characters
inside a role or text get a backslash between them, one more for each that is
there already, which `unescaped` takes away again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Each layout's fields with their types, and how they become turns.
LAYOUTS = {
    "messages": (
        {"messages": "array<struct<role string, content string>>"},
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ),
    "from_value": (
        {"conversations": "array<struct<`from` string, value string>>"},
        "transform(conversations, m -> struct("
        "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))",
    ),
    "instruction": (
        {"instruction": "string", "output": "string"},
        "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ),
    "instruction_input": (
        {"instruction": "string", "input": "string", "output": "string"},
        "array(struct('user' as role, concat(instruction, '\\n\\n', input) as text), "
        "struct('assistant' as role, output as text))",
    ),
    "prompt_response": (
        {"prompt": "string", "response": "string"},
        "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ),
    "prompt_completion": (
        {"prompt": "string", "completion": "string"},
        "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))",
    ),
}
FIELDS = {name: kind for fields, _ in LAYOUTS.values() for name, kind in fields.items()}


def paths(name: str) -> str:
    """The nested paths below a field, such as `messages[].role`, separated by spaces."""
    kind = FIELDS[name]
    if not kind.startswith("array<struct<"):
        return name
    members = kind.removeprefix("array<struct<").removesuffix(">>").replace("`", "").split(", ")
    return " ".join(f"{name}[].{member.split()[0]}" for member in members)


def fingerprint(fields) -> str:
    """The hash of a layout's nested paths."""
    return hashlib.md5(" ".join(sorted(map(paths, fields))).encode()).hexdigest()


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def gather_turns(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation from one row per turn: `key` and `messages`.

    Turns come in the order of `turn`, ties in that of role and text; repeated
    rows are turns of their own.
    """
    one = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(one)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy(key).agg(messages.alias("messages"))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """Each record's `key`, the `layout` its fingerprint picked, and its `turns`.

    Fields of known layouts must have their types; null ones count as missing,
    other columns are ignored. A record of no known layout has a null layout
    and no turns.
    """
    here = {name: F.col(name).cast(kind) if name in records.columns else F.lit(None).cast(kind) for name, kind in FIELDS.items() if name != key}
    filled = F.array(*(F.when(column.isNotNull(), F.lit(paths(name))) for name, column in sorted(here.items(), key=lambda x: paths(x[0]))))
    known = F.create_map(*(F.lit(x) for name, (fields, _) in LAYOUTS.items() for x in (fingerprint(fields), name)))
    marked = records.select(
        F.col(key).alias("record_key"),
        *(column.alias(name) for name, column in here.items()),
        F.try_element_at(known, F.md5(F.array_join(filled, " "))).alias("layout"),
    )
    turns = F.lit(None).cast("array<struct<role string, text string>>")
    for name, (_, mapping) in LAYOUTS.items():
        turns = F.when(F.col("layout") == name, F.expr(mapping)).otherwise(turns)
    none = F.array().cast("array<struct<role string, text string>>")
    return marked.select(F.col("record_key").alias(key), "layout", F.coalesce(turns, none).alias("turns"))


def format_turns(records: DataFrame, key: str, learned: str = "assistant") -> DataFrame:
    """Training text of each record of `canonical_turns`.

    Columns: `key`, `formatted`, and `loss_spans`, the start (from 1) and
    length of every stretch to learn from: the escaped texts of role `learned`.
    Null roles and texts count as empty.
    """
    parts = F.transform(
        "turns",
        lambda turn: F.struct(
            F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)).alias("head"),
            escaped(turn["text"]).alias("body"),
            turn["role"].eqNullSafe(F.lit(learned)).alias("learned"),
        ),
    )
    before = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        start, size = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct(
            (start + size + len(END)).alias("at"),
            F.when(part["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return records.select(F.col(key).alias("record_key"), parts.alias("parts")).select(
        F.col("record_key").alias(key),
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", before, place, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of `role` and `text`."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>")
        return F.struct(
            unescaped(F.substring(halves[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescaped(halves[1]).alias("text")
        )

    return F.transform(pieces, turn)


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda span: unescaped(F.substring(formatted, span["start"], span["length"]))), "")
