"""Corpus operators against plain versions of themselves, on made-up texts."""

import json
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlens.llm import archives, decontamination, language_model, licenses, packing, quality, simhash, spotsigs, toxicity
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.token_counts import count_tokens

SYLLABLES = ["ka", "lo", "mir", "ten", "vu", "sal", "dro", "pi"]
DOCS = "doc_id long, text string, score string, print string, row string, spans string, id string"


def prose(seed: int, words: int, syllables: int = 3) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "is"]) if rng.random() < 0.3 else "".join(rng.choices(SYLLABLES, k=syllables)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: NULLs, an empty and a very long text, repeated rows, and
    extra columns with names that operators use inside."""
    texts = [(1, prose(1, 60)), (2, None), (3, ""), (4, prose(4, 30_000)), (5, prose(1, 60)), (5, prose(1, 60)), (None, "lone words"), (7, " \n ")]
    return spark.createDataFrame([(i, t, "s", None, "r", "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_misspelt_insults_are_toxic():
    rng = random.Random(5)
    clean = [prose(i, rng.randint(5, 60)) for i in range(1200)]
    toxic = []
    for i in range(1200):
        words = prose(2000 + i, rng.randint(5, 60)).split()
        words.insert(rng.randrange(len(words)), rng.choice(["grumblewort", "grumbleworts", "snotface"]))  # made-up insults
        toxic.append(" ".join(words))
    model = toxicity.train_toxicity(clean[:1000] + toxic[:1000], [0] * 1000 + [1] * 1000)
    scores = toxicity.score_texts(clean[1000:] + toxic[1000:], model, {})
    assert ((scores >= 0.5) == ([False] * 200 + [True] * 200)).mean() > 0.95
    assert toxicity.score_texts([prose(9, 30) + " grumblewurt " + prose(8, 30)], model, {})[0] > 0.5


def test_word_codes_do_not_depend_on_the_other_words():
    shapes = {
        "word": "a", "Word": "Aa", "WORD": "A", "wORD": "a", "don't": "a'a", "B2B,": "A9A,", "12.50€": "9.9€", "snake_Case": "a_Aa",
        "ΟΔΟΣ": "A", "Σ": "A", "ΑΣ'": "A'", "İstanbul": "Aa", "ß²": "a", "٣٤": "9", "中文": "a", "𝐀b": "Aa", "--": "--", "\ud800x": "\ud800a",
    }

    def crc(text):
        return zlib.crc32(text.encode("utf-8", "surrogatepass"))

    assert quality.word_codes(list(shapes)) == [crc(word.lower()) << 32 | crc(shape) for word, shape in shapes.items()]
    assert quality.word_codes([]) == []


def test_each_shape_is_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(quality.zlib, "crc32", lambda data: hashed.append(data) or len(data))
    quality.word_codes(["one", "two", "three", "four"])
    assert hashed.count(b"a") == 1


def test_quality_separates_prose_from_junk():
    good = [prose(i, 80) for i in range(200)]
    junk = [" ".join([prose(i, 3)] * 20) if i % 2 else prose(i, 80).upper().replace(" ", "!! ") for i in range(200)]
    model = quality.train_quality(good[:150] + junk[:150], [1] * 150 + [0] * 150)
    scores = quality.score_texts(good[150:] + junk[150:], model, {})
    assert ((scores >= 0.7) == ([True] * 50 + [False] * 50)).mean() > 0.95


def test_classifiers_score_odd_rows(spark, odd_docs, no_docs):
    for score in (
        toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(["bad word", "fine word"], [1, 0])),
        quality.quality_score(F.col("text"), quality.train_quality([], [])),
    ):
        scores = [r[0] for r in odd_docs.select(score).collect()]
        assert len(scores) == 8 and all(0 <= s <= 1 for s in scores)
        assert no_docs.select(score).count() == 0


def test_every_choice_of_shared_bytes_contains_an_indexed_one():
    for shared in range(1, 9):
        indexed = [set(c) for c in simhash.byte_positions(shared)]
        assert all(any(c <= set(choice) for c in indexed) for choice in combinations(range(8), shared))


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng, texts = random.Random(2), []
    for i in range(150):
        words = prose(i, rng.randint(0, 120)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            if words:
                words[rng.randrange(len(words))] = "swap"
                texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.print, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t.encode(), 4) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert {i: (p & (1 << 64) - 1, c) for i, (p, c) in got.items()} == {i: (prints[i], group[i]) for i in range(len(texts))}
    odd = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert odd == {(1, 1), (5, 1), (2, 2), (3, 2), (7, 2), (4, 4), (None, None)}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 50)] + [(49, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 3 for i in [3, *range(5, 50)]}}


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    path, window = tokenizer("word_bpe_49k.json"), 64
    pieces = packing.token_pieces(odd_docs, path, end_id=2, window=window)
    model = packing.Tokenizer.from_file(path)
    whole = Counter(tuple(model.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd_docs.collect())
    rows = sorted(packing.pack(pieces, window).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled, joined = {}, {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        filled[r.sequence_id] = r.offset + r.length
        joined.setdefault((r.doc_tokens, r.start), []).append(r.ids)
    assert max(filled.values()) <= window and sum(n * len(t) for t, n in whole.items()) == sum(filled.values())
    for tokens, n in whole.items():
        assert all(np.array(tokens[s : s + window], "<u4").tobytes() in joined[len(tokens), s] for s in range(0, len(tokens), window))
    assert packing.pack(packing.token_pieces(no_docs, path, 2, window), window).count() == 0


def test_texts_encoded_by_parts_equal_whole_ones():
    signs = ["a", "B", "éÉ", "İ", "Σ", "日本", "\u0301", "\u0338", "'", "'s", "'T", "<", "<|endoftext|>", "<|ENDOFTEXT|>", "|", "=",
             ".", "’", "1", "٣", "½", " ", "\n", "\xa0", "\x01", "\x1c", "\0"]
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(3)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 9))) for _ in range(20_000)]  # made up
    known = packing.WordIds(path)
    whole = known.model.encode_batch(texts, add_special_tokens=False)
    assert list(known.of_texts(texts)) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_remembered_words_take_little_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=9)) for _ in range(100_000)]  # made up
    known = packing.WordIds(tokenizer("word_bpe_49k.json"))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for i in range(0, len(words), 1000):
            assert len(list(known.of_texts([" ".join(words[i : i + 1000])]))) == 1
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before < 80 * len(words)
    finally:
        tracemalloc.stop()


def test_least_slack_equals_trying_everything():
    rng = random.Random(4)
    for _ in range(60):
        counts = np.zeros(40, int)
        for _ in range(5):
            counts[rng.randint(1, 20)] += rng.randint(1, 2)
        lengths, room = np.flatnonzero(counts)[::-1].tolist(), rng.randint(5, 39)
        items = [length for length in lengths for _ in range(counts[length])]
        best = max(s for n in range(len(items) + 1) for c in combinations(items, n) if (s := sum(c)) <= room)
        fill = packing.least_slack(counts, lengths, room)
        assert sum(length * n for length, n in fill.items()) == best and all(n <= counts[length] for length, n in fill.items())


def test_token_counts_equal_the_library(spark, odd_docs, no_docs):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(6)
    parts = ["a", " ", "  ", "the", "\n", "▁", "é", "12", "日", "👍", "<s>", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    assert Counter(tuple(r) for r in count_tokens(docs, path, sample_rows=50).collect()) == expected
    assert count_tokens(no_docs, path).count() == 0


def test_leaks_are_found_exactly_and_nearly(spark, odd_docs, no_docs):
    item = prose(50, 60)
    nearly = item.split()
    nearly[30] = "other"
    half = " ".join(item.split()[:30])
    texts = [prose(1, 40) + " " + item.upper().replace(" ", ", ") + " " + prose(2, 9), " ".join(nearly), half, prose(3, 90), item + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, "too short"), (7, None), (6, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.length, round(r.similarity, 2)) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(d, i): v for i in (6, 9) for d, v in {0: (40, 60, 1.0), 1: (0, 60, 0.84), 4: (0, 60, 1.0)}.items()}
    assert decontamination.find_leaks(odd_docs, benchmark).count() == 0
    assert decontamination.find_leaks(no_docs, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_copy_above_the_limit_is_found(spark):
    items, copies = [], []
    for i in range(150):  # made-up items, and copies with six of 59 words replaced at an edge or one in the middle
        words = prose(500 + i, 59, 6).split()
        new = [f"new{i}x{k}" for k in range(6)]
        items.append((i, " ".join(words)))
        for copy in (words[:-6] + new, new + words[6:], words[:28] + new[:1] + words[29:]):
            copies.append((i, " ".join(copy)))
    found = decontamination.find_leaks(spark.createDataFrame(copies, "doc_id long, text string").withColumn(
        "doc_id", F.concat_ws("-", "doc_id", F.crc32("text"))), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = Counter({i: 3 for i, _ in items})
    assert Counter(r.item_id for r in found if r.doc_id.startswith(f"{r.item_id}-")) == expected and len(found) == 450


def test_licence_notices(spark, odd_docs, no_docs):
    mit = ". ".join(next(n for name, n in licenses.NOTICES if name == "MIT" and len(n) == 2)) + "."
    texts = ["Words here.\nReleased under the MIT License.\nMore words.", mit.upper(), "The license of the MIT.",
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.licenses, r.notices) for r in licenses.find_licences(docs).collect()}
    assert found == {0: (["MIT"], 1), 1: (["MIT"], 1), 2: ([], 0), 3: (["Apache-2.0", "CC-BY-NC-4.0"], 2)}
    assert all(r.licenses == [] for r in licenses.find_licences(odd_docs).collect())
    assert licenses.find_licences(no_docs).count() == 0


PUBLISHED_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def test_published_notices_are_found_however_they_are_wrapped(spark):
    rows = []
    for name, notice in PUBLISHED_NOTICES.items():
        text = "Copyright (c) 2020 A. Holder\n\n" + notice + "\n\nMore words."
        rows.append((name, text))
        for width in (40, 46, 72, 80):
            lines = [line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""]]
            rows += [(name, "\n".join(lines)), (name, "\r\n".join(lines)), (name, "/*\n" + "\n".join(" * " + line for line in lines) + "\n */")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert [(r.doc_id, r.licenses, r.notices) for r in licenses.find_licences(docs).collect()] == [(name, [name], 1) for name, _ in rows]


def test_suffix_tree_is_a_distribution_and_knows_the_language(spark, odd_docs, no_docs):
    texts = [(i, prose(i, 200, 6)) for i in range(60)]
    docs = spark.createDataFrame([*texts, (1001, texts[11][1][::-1])], "doc_id long, text string")
    rows = language_model.score_documents(docs.unionByName(odd_docs.select("doc_id", "text")), F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))).collect()
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 1]
    scores = {r.doc_id: r.score for r in held}
    assert len(rows) == 69 and 0.8 * scores[1001] < scores[11] and max(scores.values()) < 0  # the same letters, backwards
    training = [r.text for r in docs.unionByName(odd_docs.select("doc_id", "text")).collect() if r.doc_id is None or r.doc_id % 5 != 1]
    counts = Counter(w for t in training for w in [*language_model.tokens((t or "").encode()), b"\n"])
    total, size = sum(counts.values()), len(counts)
    row = next(r for r in held if r.doc_id == 11)
    words = [*prose(11, 200, 6).encode().split(), b"\n"]
    assert row.train_tokens == total and row.n_known == sum(w in counts for w in words)
    assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words))
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0
    tree = language_model.grow_tree([{"size": 0, "context": 0, "symbols": [10, 97, 98], "counts": [5, 60, 35]},
                                     {"size": 1, "context": 97, "symbols": [98], "counts": [60]}])
    assert (10.0 ** tree.log10[:, tree.classes]).sum(1) == pytest.approx(1, abs=1e-4)


def test_archives_round_trip(spark, tmp_path):
    same = "<p>" + "x" * 200
    rows = [(4, "http://a/4", same), (2, None, same), (3, "http://a/3", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 90), (None, "u", same)]
    pages = spark.createDataFrame([(*r, 1, "d") for r in rows], "page_id long, url string, html string, size int, digest string")
    archives.write_archives(pages, str(tmp_path / "a"), frame_bytes=500, bundle_bytes=600)
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 4: ("revisit", 2), None: ("revisit", 2), **{i: ("response", None) for i in (3, 5, 6, 7)}}
    assert bytes(got[7].payload).decode() == "é" * 90 and got[4].payload_bytes == 203 and got[6].payload_bytes == 0
    assert got[4].payload_digest == got[2].payload_digest
    file = next(p for p in sorted((tmp_path / "a").glob("part-*")))
    content = file.read_bytes()
    bundle = archives.Bundle(content)
    one = bundle.places[-1][0]
    assert archives.parse_record(bundle.record(one))[0]["WARC-Record-ID"].startswith("<urn:page:")
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()  # any reader skips the index
    assert plain == b"".join(bundle.records()) and json.dumps(bundle.places)
    archives.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert archives.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_edits_are_compared_with_the_next_document(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(spotsigs, "NEIGHBOURS", 3)
    texts = {i * 5: prose(i, 40) + "é" for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in spotsigs.compare_with_edits(docs).collect()}
    ids = sorted(texts)

    def chains(text):
        marked = [None if w in spotsigs.ANCHORS else w for w in re.findall(r"[^\W_]+", text.lower())]
        starts = [i for i, w in enumerate(marked) if w and (i == 0 or marked[i - 1] is None)]
        return {(marked[i], next((w for w in marked[i + 1 : i + 4] if w), None)) for i in starts}

    import hashlib
    for a, b in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[a]) // 2
        edited = texts[a][: len(texts[a]) - half] + texts[b][:half]
        assert got[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        one, other = chains(texts[a]), chains(edited)
        assert got[a].near_edited == pytest.approx(len(one & other) / len(one | other))
    odd = spotsigs.compare_with_edits(odd_docs).collect()
    assert len(odd) == 8 and len({r.fingerprint for r in odd if r.doc_id in (1, 5)}) == 1
    assert spotsigs.compare_with_edits(no_docs).count() == 0


def test_similar_fingerprints_equal_comparing_all(spark, odd_docs, no_docs):
    rng, texts = random.Random(8), []
    for i in range(12):  # made-up texts, each with copies that lose or change a few words
        words = prose(100 + i, rng.choice([8, 40, 200])).split()
        for changes in (0, 0, 1, 2, 5, 20):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(["the", "", "new" + str(rng.random())[2:6]])
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = spotsigs.fingerprint_classes(docs)
    sets = {r.class_id: set(r.chains) for r in classes.collect() if r.chains}
    for limit in (0.5, 0.8, 1.0):
        expected = {frozenset(p) for p in combinations(sets, 2) if len(sets[p[0]] & sets[p[1]]) >= limit * len(sets[p[0]] | sets[p[1]])}
        found = [frozenset((r.class_id, r.other_id)) for r in spotsigs.similar_classes(classes, limit).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
        assert expected or limit == 1
    assert spotsigs.similar_classes(spotsigs.fingerprint_classes(odd_docs)).count() == 0
    assert spotsigs.similar_classes(spotsigs.fingerprint_classes(no_docs)).count() == 0
