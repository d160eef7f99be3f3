"""Hard negatives, tokenizer alignment and the shingle join against plain versions
that compare everything with everything, on made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import alignment, hard_negatives, shingle_join

DOCS = "doc_id long, text string, size string, pair string, shingle string, set_id string, copies string"
EMBEDDINGS = "vec_id long, label int, embedding array<float>, score string, anchor_id string, vector string"


def documents(spark, texts):
    """Rows with extra columns named like those that the operators use."""
    return spark.createDataFrame([(i, text, "a", "b", "c", "d", "e") for i, text in texts], DOCS)


def varied_texts():
    """Made-up families of texts with a few words replaced, and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 12, 60]))]
        for _ in range(8):
            copy = list(base)
            for place in rng.sample(range(len(copy)), rng.randint(0, 3)):
                copy[place] = word()
            texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    texts += [None, "", " \n ", "two words", "Two Words", "two  words", texts[0], texts[0], "long " * 20_000]
    return list(enumerate(texts, 1))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents_equal_all_comparisons(spark):
    texts = varied_texts()
    sets = {i: shingles(text) for i, text in texts}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {tuple(r) for r in shingle_join.similar_documents(documents(spark, texts)).collect()}
    assert got == {(i, len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 10


def test_similar_documents_without_ids_or_rows(spark):
    rows = shingle_join.similar_documents(documents(spark, [(None, "one two"), (4, "one two"), (4, "one two"), (None, None)])).collect()
    assert Counter(map(tuple, rows)) == Counter([(None, 1, 4), (4, 1, 4), (4, 1, 4), (None, 0, None)])
    assert shingle_join.similar_documents(documents(spark, [])).count() == 0


def test_loose_copies_are_not_compared_all_with_all(spark, monkeypatch):
    """Made-up copies of one text, each too different from the others to be linked."""
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(130)], []
    for copy in range(120):
        words = list(base)
        for place in rng.sample(range(130), 5):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    compared, possible = [], shingle_join.possible

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return possible(pairs, sets, percent)

    monkeypatch.setattr(shingle_join, "possible", counted)
    sets = [shingles(text) for text in texts]
    linked = [(i, j) for j in range(120) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(documents(spark, list(enumerate(texts)))).collect()}
    assert all(got[i] == got[j] for i, j in linked) and len(set(got.values())) >= 120 - len(linked)
    assert sum(compared) < 120 * 119 // 2 // 4


def test_unlinked_copies_rarely_meet_again(spark, monkeypatch):
    """Made-up copies of one text with so many new words that none is linked: they
    share many parts, but few of their pairs may come out of the join."""
    rng = random.Random(6)
    base, texts = [f"w{i}" for i in range(1500)], []
    for copy in range(60):
        words = list(base)
        for place in rng.sample(range(0, 1500, 5), 45):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    met, candidates = [], shingle_join.candidates

    def counted(lists, pivots, percent):
        met.append(candidates(lists, pivots, percent).count())
        return candidates(lists, pivots, percent)

    monkeypatch.setattr(shingle_join, "candidates", counted)
    got = shingle_join.similar_documents(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(60)}
    assert sum(met) < 60


@pytest.mark.parametrize("percent", [40, 80, 95])
def test_similar_sets_share_an_index_key(percent):
    rng = np.random.default_rng(percent)
    common = rng.random(1 << 10) < 0.3
    for size in [*range(1, 80), *rng.integers(80, 1500, 150)]:
        shingles = rng.integers(0, 1 << 64, 2 * size, np.uint64)
        for removed in {0, (100 - percent) * size // 200, (100 - percent) * size // 100}:
            # As many new shingles as the limit allows after some were removed.
            added = 100 * (size - removed) // percent - size
            a, b = np.sort(shingles[:size]), np.sort(shingles[removed : size + added])
            if len(b) and 100 * (size - removed) >= percent * (size + added) and added >= 0:
                keys = [shingle_join.index_keys(s, percent, common) for s in (a, b)]
                assert len(np.intersect1d(*keys)), (size, removed, added)


def plain_alignment(texts, path_a, path_b):
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    names = {i: token for token, i in a.get_vocab().items()}
    found, counts = {}, Counter()
    for i, text in texts:
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = [alignment.byte_level_bytes(names[x]) for x in ids[0]], [alignment.piece_bytes(b.id_to_piece(x)) for x in ids[1]]
        if not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            continue
        groups, sides, ends = [], ([], []), [0, 0]
        places = [0, 0]
        while places[0] < len(ids[0]) or places[1] < len(ids[1]):
            side = 0 if ends[0] <= ends[1] and places[0] < len(ids[0]) else 1
            sides[side].append(ids[side][places[side]])
            ends[side] += len(parts[side][places[side]])
            places[side] += 1
            if ends[0] == ends[1]:
                groups.append(sides)
                sides = ([], [])
        links = [(x, y) for group in groups for x in group[0] for y in group[1]]
        counts.update(set(links))
        found[i] = len(ids[0]), len(ids[1]), groups, links
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for i, _ in texts:
        if i not in found:
            yield i, 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = found[i]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(counts[link] == highest[link[0]] for link in links)
        yield i, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), hashlib.sha256(written.encode()).hexdigest()


@pytest.mark.parametrize("frequent", [20, 500_000])
def test_alignment_equals_a_plain_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ["The naïve café costs 12.50 €", "The naïve café costs 12.50 €", None, "", "  two  blanks \n\n and lines ", "a ▁ sign", "你好 \x00 <|endoftext|> </s>",
             "unbelievably internationalised", " " * 3000 + "x", "don't stop", "the the the"]
    texts = list(enumerate(texts, 1))
    got = alignment.align_tokenizers(documents(spark, texts), *paths).collect()
    assert {tuple(r) for r in got} == set(plain_alignment(texts, *paths))
    assert alignment.align_tokenizers(documents(spark, []), *paths).count() == 0


def test_hard_negatives_equal_all_scores(spark):
    rng = random.Random(8)
    rows = [(i, i % 3, [rng.gauss(0.1, 0.3) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[7][2]) for i in range(40)]  # ties
    odd = [(None, 1, rows[0][2]), (901, None, rows[0][2]), (902, 1, None), (903, 1, [math.nan] * 20), (904, 1, [None] * 20)]
    df = spark.createDataFrame([(*r, "a", "b", "c") for r in rows + odd + rows[:5]], EMBEDDINGS)
    as_float = {r.vec_id: r.embedding for r in df.where("vec_id < 900").collect()}
    whole = {i: [math.floor(256 * x) for x in as_float[i]] for i, *_ in rows}
    label, expected = {i: of for i, of, _ in rows}, set()
    for anchor in range(0, 340, 50):
        scores = {i: sum(x * y for x, y in zip(whole[anchor], whole[i])) for i in whole if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            p = scores[positive]
            near = [i for i in order if label[i] != label[anchor] and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            expected |= {(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(near, 1)}
    got = hard_negatives.hard_negatives(df, df["vec_id"] % 50 == 0).collect()
    assert len(expected) > 50 and {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert hard_negatives.hard_negatives(df.limit(0), df["vec_id"] % 50 == 0).count() == 0
