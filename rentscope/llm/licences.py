"""Finding licence notices by their sentences.

Sentences are normalised and looked up among known licence sentences. The
identifiers found in a text, in order, are then matched against ordered rules;
a rule takes the identifiers it matches, so a shorter rule further down cannot
claim them again. What differs from notice to notice, such as the holder's name
or the numbers of conditions, is brought to one form first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence notices, by identifier.
SENTENCES = {
    "mit-title": "The MIT License (MIT)",
    "mit-title-short": "MIT License",
    "mit-title-article": "The MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "apache-2-the-license": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "bsd-permit": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "bsd-endorse-author": (
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-2-title": "BSD 2-Clause License",
    "bsd-3-title": "BSD 3-Clause License",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-1.1-subject": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");',
    "isc-title": "ISC License",
    "isc-permit": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-permit-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "0bsd-permit": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
    ),
    "cc0-title": "CC0 1.0 Universal",
    "cc0-dedicated": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide."
    ),
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "epl-2-terms": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0"
    ),
    "zlib-permit": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "reserved": "All rights reserved.",
}

# Names of licences, as they follow "Licensed under".
NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)", "MIT"),
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for kind, title in CC_KINDS.items():
    full = f"Creative Commons {title} 4.0 International"
    NAMES[f"CC-{kind}-4.0"] = (f"CC {kind} 4.0", f"{full} License", full)

# The GNU licences share their wording. A notice's first words differ with the work: "This library is free software;".
GNU_RULES = []
for family, title, version, date in (
    ("GPL", "General", "2", "June 1991"),
    ("GPL", "General", "3", "29 June 2007"),
    ("LGPL", "Library General", "2", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"),
    ("AGPL", "Affero General", "3", "19 November 2007"),
):
    number = version if "." in version else f"{version}.0"
    licence, name = f"{family}-{number}", f"{family.lower()}-{version}"
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
    published = "as published by the Free Software Foundation"
    SENTENCES |= {
        f"{name}-later": f"{terms} {published}, either version {version} of the License, or (at your option) any later version.",
        f"{name}-of-the-license": f"{terms} {published}, version {version} of the License.",
        f"{name}-only": f"{terms} {published}, version {version}.",
        f"{name}-kernel": f"{terms} version {version} {published}.",
        f"{name}-title": f"GNU {title} Public License Version {version}, {date}.",
        f"{name}-tag": f"SPDX-License-Identifier: {licence}",
        f"{name}-tag-later": f"SPDX-License-Identifier: {licence}+",
    }
    forms = {form for v in (version, number) for form in (f"GNU {title} Public License{sep}{v}" for sep in (", version ", " v", " "))}
    short = {form for v in (version, number) for form in (f"{family} {v}", f"{family}v{v}", f"{family} v{v}", f"{family}-{v} License")}
    named = sorted(forms | short)
    NAMES[f"{licence}-only"] = (*named, *(f"{form} only" for form in named))
    NAMES[f"{licence}-or-later"] = tuple(f"{form} or {end}" for form in named for end in ("later", "any later version"))
    GNU_RULES += [(f"{licence}-or-later", found) for found in ((f"{name}-title", f"{name}-later"), (f"{name}-later",), (f"{name}-tag-later",))]
    GNU_RULES += [(f"{licence}-only", (f"{name}-{form}",)) for form in ("of-the-license", "only", "kernel", "title", "tag")]

# Each licence's tag and the first of its names stand among the sentences, its other names below.
OTHER_WORDINGS = []
NAME_RULES = []
for licence, (first, *others) in NAMES.items():
    name = licence.lower().removesuffix("-4.0")
    SENTENCES[f"{name}-name"] = f"Licensed under the {first}."
    SENTENCES[f"{name}-tag"] = f"SPDX-License-Identifier: {licence}"
    OTHER_WORDINGS += [(f"Licensed under the {other}.", f"{name}-name") for other in others]
    NAME_RULES += [(licence, (f"{name}-name",)), (licence, (f"{name}-tag",))]

# Licences and the sentences that, in this order, give them away. Earlier rules go first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-short",)),
    ("MIT", ("mit-title-article",)),
    ("Apache-2.0", ("apache-2-the-license", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-title",)),
    *GNU_RULES,
    ("MPL-2.0", ("mpl-2-subject",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-1.1", ("mpl-1.1-subject",)),
    ("ISC", ("isc-permit",)),
    ("ISC", ("isc-permit-and",)),
    ("ISC", ("isc-title",)),
    ("0BSD", ("0bsd-permit",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("CC0-1.0", ("cc0-title",)),
    ("Unlicense", ("unlicense-free",)),
    ("EPL-2.0", ("epl-2-terms",)),
    ("Zlib", ("zlib-permit",)),
    *NAME_RULES,
    ("BSD-3-Clause", ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse-author")),
    ("BSD-3-Clause", ("bsd-3-title",)),
    ("BSD-2-Clause", ("bsd-permit", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-2-title",)),
    ("All-Rights-Reserved", ("reserved",)),
)

# Sentence openings that vary, each with the form that stands for all.
OPENINGS = {
    "licensed under ": (
        "(?:(?:this|the) (?:[a-z0-9]+ ){1,4}?(?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available) "
        "under (?:(?:the )?terms (?:and conditions )?of )?(?:the |an? )?"
    ),
    "neither the name of holder nor ": "neither the name of (?:[a-z0-9]+ ){0,12}?nor (?:the )?names of (?:(?:its|their|the|any) )?",
    "the name of holder may not ": "the names? of (?:[a-z0-9]+ ){0,12}?may not ",
}

SENTENCE_END = r"(?<=[.;:!?])\s+"


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, P for plus signs and single spaces for all else; its opening in the one form."""
    words = " ".join(re.sub("[^a-z0-9P]+", " ", sentence.lower().replace("+", "P")).split())
    for form, opening in OPENINGS.items():
        words = re.sub(f"^{opening}", form, words)
    return words


def normalised_hit(hit: Column) -> Column:
    """A sentence found in marked words, as `normalised` gives it."""
    words = F.translate(hit, "LS", "  ")
    for form, opening in OPENINGS.items():
        words = F.regexp_replace(words, f"^{opening}", form)
    return words


def marked_words(text: Column) -> Column:
    """The text's words in lower case, with P for plus signs, S between sentences, L between lines and spaces elsewhere."""
    marked = F.translate(F.regexp_replace(F.lower(text), SENTENCE_END, "S"), "\n+", "LP")
    return F.trim(F.regexp_replace(F.regexp_replace(marked, "[^a-z0-9SLP]+", " "), " ?([SL]) ?", "$1"))


def any_sentence(sentences: Iterable[str]) -> str:
    """A pattern for normalised sentences in marked words, from the start of a line or sentence to an end of one.

    Lines and sentence marks may also end inside a known sentence, as notices are wrapped and some hold a
    semicolon or colon. Where one sentence begins like another, the longer one is taken. A condition's number
    may come first, and a hint such as "see the file" last; neither belongs to the sentence, which is group 1.
    """
    endings: dict[str, list[str]] = {form: [] for form in (*OPENINGS, "")}
    for sentence in sorted(sentences, key=len, reverse=True):
        form = next(form for form in endings if sentence.startswith(form))
        endings[form].append(sentence.removeprefix(form))
    choices = "|".join(f"{OPENINGS.get(form, '')}(?:{'|'.join(ends)})" for form, ends in endings.items()).replace(" ", "[ LS]")
    return f"(?<![a-z0-9P ])(?:[0-9]{{1,2}} )?({choices})(?:(?![a-z0-9P ])|(?= see ))"


def licence_notices(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The licences each text names: `key`, `licences` (distinct, in rule order) and `sentences`.

    `sentences` lists the identifiers of all known sentences in the order of
    the text. A sentence begins and ends with a line, or at a sentence mark
    before white space, and may be wrapped over several lines, but not across
    empty ones. Null and empty texts name none. Rows are looked at one by one,
    so repeated and null keys are kept; other columns are left out.
    """
    wordings = [*((sentence, name) for name, sentence in SENTENCES.items()), *OTHER_WORDINGS]
    names = {normalised(sentence): name for sentence, name in wordings}
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    hits = F.regexp_extract_all(marked_words(F.coalesce(F.col(text), F.lit(""))), F.lit(any_sentence(names)), F.lit(1))
    found = documents.select(
        F.col(key), F.transform(hits, lambda hit: F.try_element_at(known, normalised_hit(hit))).alias("sentences")
    )
    rules = F.array(
        *(F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(names)} ").alias("names")) for licence, names in RULES)
    )
    before = F.struct(
        F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("licences")
    )
    matched = F.aggregate(
        rules,
        before,
        lambda state, rule: F.when(
            F.contains(state["left"], rule["names"]),
            F.struct(
                F.replace(state["left"], rule["names"], F.lit(" / ")).alias("left"),
                F.array_append(state["licences"], rule["licence"]).alias("licences"),
            ),
        ).otherwise(state),
        lambda state: F.array_distinct(state["licences"]),
    )
    none = F.array().cast("array<string>")
    return found.select(F.col(key), F.when(F.size("sentences") > 0, matched).otherwise(none).alias("licences"), "sentences")
