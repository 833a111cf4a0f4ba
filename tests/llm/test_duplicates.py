"""Exact and similar documents against brute force, on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from quotemart.llm import golomb
from quotemart.llm.exact_dedup import exact_duplicates
from quotemart.llm.shingle_join import similar_documents

SCHEMA = "doc_id long, text string, keep_id string, suspect int"


def frame(spark, texts, parts=3):
    """Documents with extra columns whose names occur inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(parts)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("values", [[], [7], [5, 5, 5], [0, 2**64 - 1], list(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))])
def test_golomb_round_trip(values):
    wanted = np.sort(np.array(values, dtype=np.uint64))
    assert np.array_equal(golomb.decode(golomb.encode(wanted)), wanted)


def test_golomb_takes_few_bytes():
    values = np.sort(np.random.default_rng(2).integers(0, 2**64, 100_000, dtype=np.uint64))
    assert len(golomb.encode(values)) < 6.5 * len(values)


def test_exact_duplicates(spark):
    texts = [(1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "É a"), (6, "é a"), (7, "long " * 50_000), (8, "LONG " * 50_000),
             (9, " same text"), (None, "same text"), *((i, "many copies") for i in range(100, 400))]
    got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts)).collect()}
    known = [(i, lowered(t)) for i, t in texts if i is not None]
    assert set(got) == {i for i, _ in known}
    for i, text in known:
        group = [j for j, other in known if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_and_missing_rows(spark):
    got = exact_duplicates(frame(spark, [(1, "a"), (1, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    assert exact_duplicates(frame(spark, [])).count() == 0
    assert similar_documents(frame(spark, [])).count() == 0


def brute_force(texts, width, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()})
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, width, percent):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [(1, None), (2, ""), (3, "one"), (4, "ONE"), (5, "one two"), (6, " \n\t ")]
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([8, 30, 150, 700]))]
        for copy in range(6):
            edited = list(words)
            for _ in range(int(len(words) * copy * 0.006)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append((10 + base * 10 + copy, " ".join(edited)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts), width=width, percent=percent).collect()}
    assert got == brute_force(texts, width, percent)


@pytest.mark.parametrize("width, percent, edits", [(3, 90, [1, 3, 4, 6]), (5, 80, [1, 5, 6, 8])])
def test_variants_around_one_text(spark, width, percent, edits):
    """Variants near the threshold from a shared original; some share their edits and link only with each other."""
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(200)]
    texts = [(0, " ".join(words))]
    for family in range(25):
        shared = list(words)
        for _ in range(rng.choice(edits)):
            at = rng.randrange(len(shared))
            shared[at:at + 1] = rng.choice([[], [f"f{family}"], [f"f{family}", "more"]])
        for copy in range(5):
            edited = list(shared)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = f"v{rng.randrange(40)}"
            texts.append((1 + family * 5 + copy, " ".join(edited)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts), width=width, percent=percent).collect()}
    wanted = brute_force(texts, width, percent)
    assert got == wanted and len({component for _, component in wanted.values()}) > 5
