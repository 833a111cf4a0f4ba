"""Measures, scores, spans, pieces and mixture on small made-up texts."""

import hashlib
import random
import time
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from quotemart.llm.mixing import block_slots, mixed_order
from quotemart.llm.pieces import Encoder, Vocabulary, decode_documents, encode_documents
from quotemart.llm.personal_data import personal_data, reliabilities
from quotemart.llm.quality import MEASURES, accepted_documents, quality_verdicts
from quotemart.llm.toxicity import toxicity_scores
from quotemart.llm.word_counts import word_log_counts

ODD_TEXTS = ["", " ", "\n\n", "a", "x y", "two  spaces\tand tab", "日本語 😀 é", "same line\nsame line\n same line\n\nsame line", "a b c a b c a b c d",
             "### $$$ | <b>", "long " * 30_000, "é" * 5000]
SCHEMA = "doc_id long, text string, lang string, source string, bits double, id int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0.5, 1) for i, t, lang, source in rows], SCHEMA)


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(spark):
    rows = [(i, t, None if i % 3 else "en", "s") for i, t in enumerate(ODD_TEXTS)] + [(99, None, "en", "s"), (None, "a", "en", "s")]
    got = {r.doc_id: r for r in quality_verdicts(frame(spark, rows)).collect()}
    assert len(got) == len(ODD_TEXTS) + 1
    for i, text in [*enumerate(ODD_TEXTS), (99, "")]:
        assert tuple(got[i][m] for m in MEASURES) == expected_measures(text), text[:40]
        assert not (got[i].base_failed and got[i].kept)
    assert quality_verdicts(frame(spark, [])).count() == 0


def test_noise_is_rejected_and_mixed_languages_are_kept(spark):
    # Two made-up languages; noise replaces some letters of the first one.
    draw = np.random.default_rng(3)
    syllables = {"aa": "ka lo mi ter san du vel".split(), "bb": "ne pu so bir wol gat fim".split()}

    def sentence(language):
        return " ".join("".join(draw.choice(syllables[language], draw.integers(1, 5))) for _ in range(draw.integers(5, 15))) + "."

    rows = [(i, " ".join(sentence("ab"[i % 2] * 2) for _ in range(12)), "ab"[i % 2] * 2, "s") for i in range(600)]
    rows += [(1000 + i, " ".join(sentence("aa" if k < 6 else "bb") for k in range(12)), "aa", "s") for i in range(10)]
    for i in range(10):
        letters = list(" ".join(sentence("aa") for _ in range(12)))
        for at in draw.choice(len(letters), len(letters) // 20, replace=False):
            letters[at] = letters[at] if letters[at] == " " else str(draw.choice(list("kalomitersnduv")))
        rows.append((2000 + i, "".join(letters), "aa", "s"))
    kept = {r.doc_id for r in quality_verdicts(frame(spark, rows)).where("kept").collect()}
    assert len(kept & set(range(600))) > 590
    assert kept >= set(range(1000, 1010)) and not kept & set(range(2000, 2010))


def test_invented_words_are_rejected_though_spelt_like_real_ones(spark):
    # All words are made up for the test: 3,000 that the texts share, and ones that a single text invents from the same syllables.
    draw = np.random.default_rng(5)
    syllables = "ka lo mi ter san du vel ne pu so bir wol".split()
    words = ["".join(draw.choice(syllables, 4)) for _ in range(3000)]
    rows = [(i, " ".join(draw.choice(words, 120)), "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join("".join(draw.choice(syllables, 4)) for _ in range(120)), "en", "s") for i in range(10)]
    kept = {r.doc_id for r in quality_verdicts(frame(spark, rows)).where("kept").collect()}
    assert len(kept & set(range(400))) > 390 and not kept & set(range(1000, 1010))


def test_words_are_counted_in_all_other_texts(spark):
    texts = [*ODD_TEXTS, "a b c", "a " * 300, "x y", "x y"]
    counts = [Counter(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
    total = sum(counts, Counter())
    rows = spark.createDataFrame([(i, -i, t) for i, t in enumerate(texts)] + [(1, 7, "a")], "id long, mark long, text string").repartition(3)
    total["a"] += 1
    got = {(r.id, r.mark): r.log_counts for r in word_log_counts(rows).collect()}
    for i, own in enumerate(counts):
        assert got.get((i, -i), 0) == pytest.approx(sum(n * np.log2(1 + total[w] - n) for w, n in own.items()), abs=1e-3 * (1 + own.total()))
    assert got[1, 7] == pytest.approx(np.log2(total["a"]), abs=1e-3)


def test_accepted_documents_are_whole_rows_judged_one_by_one(spark):
    # Two made-up texts share an id; one has too few words.
    text = " ".join(f"word{i}" for i in range(60))
    documents = frame(spark, [(1, text, "en", "s"), (1, "short", "en", "t"), (1, text, None, "u"), (2, None, "en", "s"), (None, text, "en", "s")])
    assert sorted(map(tuple, accepted_documents(documents).collect()), key=str) == [(1, text, "en", "s", 0.5, 1), (1, text, None, "u", 0.5, 1)]


def test_toxicity_learns_from_labels(spark):
    # The insult is made up for the test.
    filler = ["meadow", "lantern", "harbour", "violet", "copper", "orchard", "thimble"]
    rows = [(i, " ".join(filler[(i * k) % 7] for k in range(1, 9)) + (". You gromblewort." if i % 4 == 0 else "."), "en", "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity_scores(frame(spark, [*rows, (900, None, "en", "s")]), labels).collect()
    assert len(got) == 401 and any(r.held_out for r in got)
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 400) and 0 <= r.score <= 1 for r in got)
    assert toxicity_scores(frame(spark, rows[:5]), labels.limit(0)).count() == 5


def test_personal_data(spark):
    # Addresses, numbers and the password are made up for the test.
    text = "é mail a.b@x.example.com or 10.0.0.300 10.1.2.3, card 4111 1111 1111 1111 call +1 (555) 010-9999 a@b.c_d@e.f password=Zx81kQpp90aa"
    rows = [(1, text, "en", "s"), (2, None, "en", "s"), (3, "12 " * 20_000, "en", "s"), (4, "9" * 50_000, "en", "s"), (None, text, "en", "s")]
    got = {r.doc_id: r for r in personal_data(frame(spark, rows)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (3, 1, 1, 1)
    spans = [x.split(":") for x in got[1].spans.split(",")]
    assert [text[int(a):int(b)] for kind, a, b in spans if kind != "credential"] == [
        "a.b@x.example.com", "a@b.c", "_d@e.f", "10.1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert all(got[i].spans == "" for i in (2, 3, 4))
    assert personal_data(frame(spark, [])).count() == 0


def test_agreeing_labelers_outweigh_a_random_one():
    posterior = reliabilities([((1, 1, 0), 40), ((1, 1, 1), 40), ((0, 0, 0), 40), ((0, 0, 1), 40)])
    assert posterior[1, 1, 0] > 0.9 and posterior[0, 0, 1] < 0.1


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    texts = [*ODD_TEXTS, "Mississippi's bananas, 1234567 ==== ababab", " lead", "trail ", "don’t https://example.com/a?b=c"]
    encoded = encode_documents(frame(spark, [*((i, t, "en", "s") for i, t in enumerate(texts)), (99, None, "en", "s")]), model_file)
    got = {r.doc_id: r for r in encoded.collect()}
    library = SentencePieceProcessor(model_file=model_file)
    assert all(got[i].pieces == library.encode(t) and got[i].restored for i, t in enumerate(texts)) and got[99].pieces == []
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, model_file).collect()}
    assert all(decoded[i] == t for i, t in enumerate(texts))


def test_unigram_search_finds_the_best_path(model_file):
    vocabulary = Vocabulary(model_file)
    vocabulary.merging = False
    scores = {p: vocabulary.scores[i] for i, p in enumerate(b.decode().replace(" ", "▁") for b in vocabulary.bytes[259:]) for i in [i + 259]}

    def best(word):
        return max((scores[word[:n]] + (best(word[n:]) if n < len(word) else 0) for n in range(1, len(word) + 1) if word[:n] in scores), default=-1e9)

    for word in ("banana", "▁wordish", "abcabc"):
        pieces, _ = Encoder(vocabulary).vocabulary.encode_equal([word])
        assert vocabulary.scores[pieces].sum() == best(word)


def test_mixture_stays_within_a_block_of_its_shares(spark):
    rows = [(i, "x" * 100, "en", ["a", "a", "a", "b", None][i % 5]) for i in range(3000)] + [(None, "x", "en", "a"), (5000, None, "en", "a")]
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 2.0)], "source string, weight double")
    placed = mixed_order(frame(spark, rows), weights, block_chars=1000)
    assert placed.count() == placed.select("doc_id").distinct().count() == 3001
    blocks = placed.groupBy("source", "block").agg(F.min("slot").alias("slot"), F.max("slot").alias("last")).collect()
    assert all(b.slot == b.last for b in blocks) and len({b.slot for b in blocks}) == len(blocks)
    shares, placed_by = {"a": 0.5, "b": 0.3, "": 0.2}, Counter()
    end = min(max(b.slot for b in blocks if b.source == s) for s in shares)
    for slot, source in sorted((b.slot, b.source) for b in blocks if b.slot <= end):
        placed_by[source] += 1
        assert all(abs(placed_by[s] - w * (slot + 1)) < 1 for s, w in shares.items())
    assert mixed_order(frame(spark, [])).count() == 0


@pytest.mark.parametrize("weights", [[i ** 0.5 for i in range(1, 21)], [2000.0] + [1.0] * 2000, [0.7, 0.2, 0.1]])
def test_every_source_stays_within_a_block_of_its_exact_share(weights):
    total, n_slots = sum(weights), 30_000
    picks, numbers, slots = map(np.asarray, block_slots(weights, [int(n_slots * w / total) + 2 for w in weights]))
    assert np.array_equal(slots[:n_slots], np.arange(n_slots))
    for i, weight in enumerate(weights):
        own = slots[(picks == i) & (slots < n_slots)]
        share, k = weight / total, np.arange(len(own))
        assert np.array_equal(numbers[picks == i][:len(own)], k)
        assert np.all(np.abs(k + 1 - share * (own + 1)) < 1 + 1e-9) and np.all(np.abs(k - share * own) < 1 + 1e-9)
        assert abs(len(own) - share * n_slots) < 1 + 1e-9


def test_sources_without_weight_follow_the_others():
    picks, numbers, slots = block_slots([0.0, 3.0, 1e-300, 1.0], [2, 3, 2, 1])
    assert sorted(picks[:4]) == [1, 1, 1, 3] and sorted(picks[4:]) == [0, 0, 2, 2]
    assert list(slots) == sorted(set(slots)) and block_slots([], []) == (picks[:0], numbers[:0], slots[:0])


BASE_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    """Spans by Python's own search, without any of the operator's steps."""
    def fits(kind, found):
        digits = [int(x) for x in found if x.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(x) < 256 for x in found.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in BASE_PATTERNS.items() for m in re.finditer(p, text) if fits(kind, m[0])]


def test_base_spans_equal_a_plain_search(spark):
    """Made-up strings of the characters that the patterns are about."""
    rng = random.Random(4)
    parts = ["a", "@", ".", "-", " ", "+", "(", "1", "25", "256", "0", "4111 1111 1111 1111", "a@b.c", "10.0.0.1", "é", "\n", "+49 30 1234567"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 12, 40, 1500]))) for _ in range(400)]
    got = {r.doc_id: r for r in personal_data(frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        wanted = base_spans(text)
        assert [x for x in got[i].spans.split(",") if x and not x.startswith("credential")] == wanted
        assert got[i].base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()


def test_long_tables_of_numbers_and_addresses_take_seconds(spark):
    numbers = " ".join(f"{i}.5" for i in range(200_000))
    addresses = " ".join(f"n{i}@example.com x{i}" for i in range(20_000))
    begin = time.monotonic()
    got = {r.doc_id: r.n_email for r in personal_data(frame(spark, [(1, numbers, "en", "s"), (2, addresses, "en", "s")])).collect()}
    assert got == {1: 0, 2: 20_000} and time.monotonic() - begin < 60
