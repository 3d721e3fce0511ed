"""Quality rules, line removal, chat formatting and licence notices on small made-up rows."""

import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from rentscope.llm import chat, licences, line_dedup, quality


def test_repeated_words_match_a_count_of_windows(spark):
    texts = ["a b c d e a b c d e f", "a a a a a a a", "one two", "", None, "x\ny\nx\n \nx", "a b c d e f a b c d e"]
    ledger = quality.quality_ledger(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text")
    for row in ledger.collect():
        words, places = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id] or ""), {}
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at : at + 5]), []).append(at)
        covered = {at + n for found in places.values() if len(found) > 1 for at in found for n in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
    assert ledger.where("id = 5").first().n_dup_lines == 2


def test_ablation_counts_what_only_one_rule_fails(spark):
    bits = quality.BITS
    rows = [(bits["few_words"],), (bits["few_words"] | bits["symbols"],), (bits["symbols"],), (0,)]
    told = quality.ablations(spark.createDataFrame(rows, "failures long"), "prose")
    counts = {row.rule: (row.fails, row.fails_alone) for row in told.collect()}
    assert counts["few_words"] == (2, 1) and counts["symbols"] == (2, 1) and counts["capitals"] == (0, 0)


def test_banded_distance_matches_the_full_one(spark):
    pairs = [("kitten sat here", "sitting sat here"), ("abcdefgh", "abcdefgh"), ("abcdefgh", "xbcdefghi"), ("abcdefgh", "bcdefgha")]
    frame = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        near = line_dedup.banded_distance(F.split("a", ""), F.split("b", ""), edits) <= edits
        rows = frame.where(F.length("b") - F.length("a") <= edits).select(near.alias("near"), (F.levenshtein("a", "b") <= edits).alias("full"))
        assert all(row.near == row.full for row in rows.collect())


def test_lines_a_few_edits_apart_count_together(spark):
    line = "this line stands at the foot of every page"
    edited = line.replace("foot", "fool").replace("page", "pages")
    texts = [f"first\n{line}", f"{line}\nsecond", edited, f"{line}\n{line}", "a line of its own, which stays", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "7 as positions")
    kept = line_dedup.drop_recurring_lines(frame, "id", "text", copies=4).collect()
    assert {row.id: row.text for row in kept} == {
        0: texts[0], 1: "second", 2: "", 3: "", 4: texts[4], 5: None, 6: ""
    }
    assert {row.positions for row in kept} == {7}


def test_long_lines_recur_from_their_second_occurrence(spark):
    long = "a paragraph that two otherwise different documents have in common"
    texts = [f"one\n{long}", f"two\n{long}", f"three\n{long}s", "a short line of text\nfour", "a short line of text\nfive"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    kept = {row.id: row.text for row in line_dedup.drop_recurring_lines(frame, "id", "text").collect()}
    assert kept == {0: texts[0], 1: "two", 2: "three", 3: texts[3], 4: texts[4]}


def test_chat_texts_survive_control_strings_in_any_layout(spark):
    said = r"a <|end|> b <\| c <\\| <"
    records = spark.createDataFrame(
        [(1, said, said, None, None), (2, None, None, said, said), (3, said, None, None, said), (4, None, None, None, None)],
        "id long, prompt string, response string, instruction string, output string",
    )
    turns = chat.canonical_turns(records, "id")
    assert {r.id: r.layout for r in turns.collect()} == {1: "prompt_response", 2: "instruction", 3: None, 4: None}
    formatted = chat.format_turns(turns, "id")
    read = formatted.select("id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in read.where("id < 3").collect():
        assert [tuple(turn) for turn in row.turns] == [("user", said), ("assistant", said)] and row.learned == said


def test_longer_licence_rules_take_their_sentences(spark):
    bsd = " ".join(licences.SENTENCES[name] for name in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"))
    texts = [bsd, "text\nReleased under the  MIT license.\nAll rights reserved.", "This mentions a licence.", None]
    rows = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text").collect()
    assert [row.licences for row in sorted(rows)] == [["BSD-3-Clause"], ["MIT", "All-Rights-Reserved"], [], []]


def test_every_licence_rule_finds_its_own_notice(spark):
    texts = [" ".join(licences.SENTENCES[name] for name in names) for _, names in licences.RULES]
    rows = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text").collect()
    assert [row.licences for row in sorted(rows)] == [[licence] for licence, _ in licences.RULES]


def test_wrapped_and_single_line_notices_are_found_together(spark):
    bsd = [licences.SENTENCES[name] for name in ("bsd-permit", "bsd-source", "bsd-binary")]
    wrapped = "\n".join(" * " + line for sentence in bsd for line in textwrap.wrap(sentence, 50))
    texts = [
        f"{wrapped}\n\nPictures\nLicensed under CC BY 4.0.\nmore text",
        f"Pictures\nLicensed under CC BY 4.0.\nCode\n{wrapped}",
        "Licensed under\n\nCC BY 4.0.",
        "Not licensed under CC BY 4.0.",
    ]
    rows = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text").collect()
    assert [row.licences for row in sorted(rows)] == [["CC-BY-4.0", "BSD-2-Clause"]] * 2 + [[], []]
    assert [row.sentences[0] for row in sorted(rows)[:2]] == ["bsd-permit", "cc-by-name"]


def test_notices_of_common_licences_are_recognised(spark):
    gnu = "free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
    later = "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    notices = {
        "GPL-2.0-or-later": "This program is " + gnu.format(";", "General") + later.format(";", 2),
        "GPL-3.0-or-later": "This program is " + gnu.format(":", "General") + later.format(",", 3),
        "LGPL-2.1-or-later": "This library is " + gnu.format(";", "Lesser General") + later.format(";", 2.1),
        "AGPL-3.0-or-later": "This program is " + gnu.format(":", "Affero General") + later.format(",", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
        "ISC": "ISC License\n\nCopyright (c) 2020, A. Name",
        "CC0-1.0": "CC0 1.0 Universal\n\nStatement of Purpose",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
    }
    rows = licences.licence_notices(spark.createDataFrame(list(notices.items()), "id string, text string"), "id", "text").collect()
    assert {row.id: row.licences for row in rows} == {licence: [licence] for licence in notices}


def test_notices_are_recognised_whatever_they_name(spark):
    bsd = [licences.SENTENCES[name] for name in ("bsd-permit", "bsd-source", "bsd-binary")]
    end = "may be used to endorse or promote products derived from this software without specific prior written permission."
    notices = {
        "\n".join([*bsd, f"Neither the name of Sample Works Inc. nor the names of its contributors\n{end}"]): "BSD-3-Clause",
        f"{bsd[0]}\n(1) {bsd[1]}\n(2) {bsd[2]}\n(3) Neither the name of the\nMüller & Co nor the names of their contributors {end}": "BSD-3-Clause",
        f"{bsd[0]}\n1. {bsd[1]}\n2. {bsd[2]}\nNeither the name of the game nor its rules matter.": "BSD-2-Clause",
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0+\nimport os": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: LGPL-2.1-only */": "LGPL-2.1-only",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright": "GPL-3.0-only",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": "LGPL-2.1-only",
        "The code is available under the terms of the GPLv3 or later.": "GPL-3.0-or-later",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "This project is not licensed under the MIT License.": None,
        "This project was licensed under the MIT License until 2019.": None,
        "The name of the house may not be used.": None,
    }
    rows = licences.licence_notices(spark.createDataFrame([(text,) for text in notices], "text string"), "text", "text").collect()
    assert {row.text: row.licences for row in rows} == {text: [name] if name else [] for text, name in notices.items()}


def edit_distance(one, other):
    """Levenshtein distance from its definition."""
    above = list(range(len(other) + 1))
    for row, left in enumerate(one, 1):
        line = [row]
        for column, right in enumerate(other, 1):
            line.append(min(above[column] + 1, line[-1] + 1, above[column - 1] + (left != right)))
        above = line
    return above[-1]


def test_removed_lines_equal_those_of_comparing_all_lines(spark):
    chance = random.Random(9)
    base = ["Measured value at the station: 1000", "a line that stands in many texts, here and there", "twenty characters ok"]
    lines = []
    for _ in range(160):
        line = chance.choice([*base, *lines[-20:]])  # chains of ever more distant lines
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(line))
            line = line[:at] + chance.choice(["", "x", "7", line[at] + "y"]) + line[at + 1 :]
        lines.append(line)
    texts = [(n // 4, at, line) for n, line in enumerate(lines) for at in [n % 4]]
    rows = [(key, "\n".join(line for other, _, line in texts if other == key)) for key in range(40)]
    first, count = {}, Counter(lines)
    for key, at, line in texts:
        first.setdefault(line, (key, at))
    near = {a: [b for b in first if b != a and edit_distance(a, b) <= 2] for a in first if len(a) >= 20}
    near = {a: [b for b in others if len(b) >= 20] for a, others in near.items()}
    originals = {a for a, others in near.items() if all(first[a] < first[b] for b in others)}
    expected = set()
    for key, at, line in texts:
        if line in near:
            long = any(len(a) >= 40 for a in [line, *near[line]])
            recurs = count[line] + sum(count[b] for b in near[line]) > (1 if long else 6)
            copied = line not in originals and any(b in originals for b in near[line])
            if recurs and (copied or (key, at) != first[line]):
                expected.add((key, at))
    frame = spark.createDataFrame(rows, "id long, text string").repartition(3)
    assert {tuple(row) for row in line_dedup.recurring_lines(frame, "id", "text").collect()} == expected
    assert len(expected) > 50 and any(a not in originals and not set(near[a]) & originals for a in near)
