"""Licence notices in texts, recognised by their sentences.

A text is normalised to words and the places where a sentence may begin or end.
Each licence sentence that stands between two such places is replaced by its
identifier, and the sequence of identifiers is matched against rules: the
sentences of a notice in their order.  Line breaks, colons and abbreviations
within a licence sentence do not matter, so wrapped notices are found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules: licence, and the sentences of one of its notices in order, in lower
# case with punctuation as single blanks.
NOTICES = [
    ("MIT", ["released under the mit license"]),
    ("MIT", ["licensed under the mit license"]),
    ("MIT", [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
    ]),
    ("Apache-2.0", ["licensed under the apache license version 2 0"]),
    ("Apache-2.0", [
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
        "license",
    ]),
    ("BSD-3-Clause", ["released under the bsd 3 clause license"]),
    ("BSD-3-Clause", [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ]),
    ("GPL-2.0", ["this work is licensed under the gnu general public license version 2"]),
    ("GPL-3.0", ["this work is licensed under the gnu general public license version 3"]),
    ("GPL-3.0-or-later", [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any "
        "later version",
    ]),
    ("AGPL-3.0", ["this work is licensed under the gnu affero general public license version 3"]),
    ("MPL-2.0", ["this source code form is subject to the terms of the mozilla public license v 2 0"]),
    ("CC0-1.0", ["licensed under cc0 1 0"]),
    *[
        (f"CC-{kind.upper().replace(' ', '-')}-{version}", [f"{opening} cc {kind} {version.replace('.', ' ')}"])
        for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
        for version in ("3.0", "4.0")
        for opening in ("licensed under", "this work is licensed under")
    ],
]
SENTENCES = sorted({sentence for _, notice in NOTICES for sentence in notice})
# White space after these signs may end a sentence, as may any line break.
SENTENCE_ENDS = r"(?<=[.!?:;)])\s+"
# The longest first: a wrapped notice may break where a shorter sentence ends.
LICENCE_SENTENCE = (
    r"(?<![^\n]) *(?:"
    + "|".join(s.replace(" ", r"[ \n]+") for s in sorted(SENTENCES, key=len, reverse=True))
    + r")(?= *(?:\n|\z))"
)


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences of a text in their order, as an
    array; other sentences are left out."""
    known = F.create_map(*[F.lit(x) for i, sentence in enumerate(SENTENCES) for x in (sentence, i)])
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_ENDS, "\n"), r"[^a-z0-9\n]+", " ")
    found = F.regexp_extract_all(plain, F.lit(LICENCE_SENTENCE), F.lit(0))
    return F.transform(found, lambda s: F.element_at(known, F.trim(F.regexp_replace(s, r"[ \n]+", " "))))


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` (distinct, in alphabetical order), ``notices``
    (how many notices were recognised) and ``sentences`` (how many licence
    sentences) for every row; NULL and empty texts have none."""
    found = documents.select("doc_id", licence_sentences(F.col("text")).alias("ids"))
    sequence = F.concat(F.lit(" "), F.array_join(F.transform("ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), ""))
    number = {sentence: i for i, sentence in enumerate(SENTENCES)}
    counts = [
        F.struct(F.lit(name).alias("license"),
                 F.regexp_count(F.col("sequence"), F.lit("".join(f"<{number[s]}>" for s in notice))).alias("n"))
        for name, notice in NOTICES
    ]
    some = F.when(F.size("ids") > 0, F.filter(F.array(*counts), lambda c: c["n"] > 0))
    return (
        found.select("doc_id", "ids", sequence.alias("sequence"))
        .select("doc_id", F.greatest(F.size("ids"), F.lit(0)).alias("sentences"), some.alias("matched"))
        .select(
            "doc_id",
            F.coalesce(F.array_sort(F.array_distinct(F.transform("matched", lambda c: c["license"]))),
                       F.array().cast("array<string>")).alias("licenses"),
            F.coalesce(F.aggregate("matched", F.lit(0), lambda total, c: total + c["n"]), F.lit(0)).alias("notices"),
            "sentences",
        )
    )
