"""Spelling variants, collocations and shards against brute force, on small made-up texts."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quotemart.llm import collocations, spelling
from quotemart.llm.collocations import collocations as find_collocations
from quotemart.llm.sharding import balanced_shards, differenced
from quotemart.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, word string, n int, phrase string, shard int, part int"


def frame(spark, rows, parts=3):
    """Documents (id, text, lang) with extra columns whose names occur inside the operators."""
    return spark.createDataFrame([(i, t, l, "x", 1, "x", 1, 1) for i, t, l in rows], SCHEMA).repartition(parts)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(t)))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    result = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n, len(near[w]), words[form[w]] if form[w] else None)
    return result


def edited(rng, word, letters):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[at]]) + word[at + 1:]


@pytest.mark.parametrize("cell_words, leaf_words", [(15_000, 24), (40, 2)])
def test_spelling_variants(spark, monkeypatch, cell_words, leaf_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng, letters, texts = random.Random(5), "abcdeéàÿ", [None, "", "123 ... ab", "straße×größere÷Straße größere " * 2]
    for _ in range(40):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 11)))
        family = [(word, 240), (edited(rng, word, letters), 24)]
        family += [(edited(rng, family[1][0], letters), rng.choice([1, 2, 3])) for _ in range(8)]
        texts += [f"{w.capitalize()}, {w}-{w}" for w, n in family for _ in range(n // 2)]
    texts.append("longest" * 3000 + " " + "longest" * 3000 + "a")
    got = spelling_variants(frame(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    wanted = variants_by_hand(texts)
    assert {r.word: tuple(r)[1:] for r in got} == wanted and len(got) == len(wanted)
    assert any(r.form and r.root != r.form for r in got)


def test_no_words(spark):
    assert spelling_variants(frame(spark, [])).count() == 0
    assert spelling_variants(frame(spark, [(1, None, None), (2, "short words only", "en")])).count() == 0


def collocations_by_hand(rows, longest, least, top):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for key, a in counts.items():
        lang, *words = key
        if len(words) < 2 or a < least:
            continue
        longer = [f for other, f in counts.items() if f >= least and len(other) > len(key) and other[0] == lang
                  and any(other[i:i + len(words)] == key[1:] for i in range(1, len(other)))]
        if any(100 * f >= 50 * a for f in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], total[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    result = []
    for row in found:
        ranks[row[0]] += 1
        if ranks[row[0]] <= top:
            result.append((row[0], ranks[row[0]], *row[1:]))
    return result


@pytest.mark.parametrize("longest, top, block", [(3, 2000, 2_000_000), (3, 25, 500), (2, 2000, 2_000_000), (5, 2000, 3000)])
def test_collocations(spark, monkeypatch, longest, top, block):
    monkeypatch.setattr(collocations, "BLOCK_EDGES", block)
    rng = random.Random(longest)
    common, fixed = ["the", "of", "New", "York", "é", "a\x0bb", "#"], ["terms and conditions may apply to all", "new york city"]
    rows = [(1, None, "en"), (2, "", None), (3, " .\t, ;\n", "fr"), (None, "new york " * 4000, None)]
    for i in range(60):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) for _ in range(60)]
        rows.append((i, "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for p in parts), rng.choice(["en", "fr", None])))
    got = find_collocations(frame(spark, rows), longest=longest, top=top).collect()
    assert sorted(tuple(r)[:8] for r in got) == sorted(collocations_by_hand(rows, longest, 10, top)) and got


def test_fixed_wording_is_as_long_as_the_path(spark):
    """Made-up notice of nine words among changing words: no word of it has another neighbour."""
    rows = [(i, f"x{i} this notice was made up to test one path y{i}", "en") for i in range(12)]
    got = find_collocations(frame(spark, rows)).collect()
    assert len(got) == 7 and {r.wording_words for r in got} == {9} and {(r.score, r.a) for r in got} == {(1_000_000, 12)}


def test_edges_survive_packing():
    rng = np.random.default_rng(3)
    for n in (0, 1, 9, 5000):
        edges, weights = collocations.added_up(rng.integers(0, 7, (4, n), dtype=np.uint64), np.ones(n, dtype=np.int64))
        back = collocations.unpacked(collocations.packed(edges, weights), 4)
        assert np.array_equal(back[0], edges) and np.array_equal(back[1], weights) and weights.sum() == n


def test_no_phrases(spark):
    assert find_collocations(frame(spark, [])).count() == 0
    assert find_collocations(frame(spark, [(1, "one two three", "en"), (2, None, None)])).count() == 0


def spread(sizes, places, shards):
    sums = [0] * shards
    for size, place in zip(sizes, places):
        sums[place] += size
    return max(sums) - min(sums)


def test_differencing_is_tighter_than_filling_the_smallest():
    rng = random.Random(1)
    for shards in (2, 5, 8):
        sizes = [int(rng.paretovariate(1.2) * 1000) for _ in range(2000)]
        filled, places = [0] * shards, []
        for size in sorted(sizes, reverse=True):
            places.append(filled.index(min(filled)))
            filled[places[-1]] += size
        by_filling = spread(sorted(sizes, reverse=True), places, shards)
        assert spread(sizes, differenced(sizes, shards), shards) <= by_filling
    assert differenced([], 3) == [] and differenced([5], 1) == [0] and sorted(differenced([4, 4, 4], 3)) == [0, 1, 2]


def test_balanced_shards(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 900), None) for i in range(900)]
    rows += [(5000 + i, "many copies" * 5, None) for i in range(400)] + [(7, "repeated row", None)] * 3 + [(None, None, None), (1, "", None), (2, "x" * 40_000, None)]
    got = balanced_shards(frame(spark, rows, 5)).collect()
    texts = {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows}
    assert len(got) == len(rows) and {(r.doc_id, r.size, r.text_crc32) for r in got} == texts
    shard_of, sums = {}, Counter()
    for r in got:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
        sums[r.shard] += r.size
    assert set(sums) == set(range(8)) and max(sums.values()) - min(sums.values()) < 0.01 * sum(sums.values()) / 8
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(frame(spark, [])).count() == 0
