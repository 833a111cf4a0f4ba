"""Stages of the corpus pipeline on small made-up documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from quotemart.llm import shingle_join
from quotemart.llm.tables import possibly_among, written
from quotemart.session import checkpoint_root
from tests.test_plans import plan

SCHEMA = "doc_id long, text string, lang string, source string"


def test_repeated_rows_leave_one_copy(spark):
    rows = [(1, "Said once", "en", "a")] * 2 + [(1, "said ONCE", "en", "a"), (2, "other words", "en", "a"), (2, "more of them", "en", "a"),
                                                (3, "other words", "en", "b"), (4, None, "en", "b"), (4, "", "en", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, (r.text or "").lower()) for r in left.collect()) == [(1, "said once"), (2, "more of them"), (3, "other words"), (4, "")]


def test_repeated_rows_leave_one_near_copy(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "en", "a")] * 2 + [(5, text + " more", "en", "a"), (6, "quite another text", "en", "a")], SCHEMA).repartition(3)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 6]


def test_piece_ids_come_in_the_order_of_the_mixture(spark):
    # Later documents are longer, so files come back in another order than they were written in.
    docs = spark.createDataFrame([(i, f"text {i} " * (1 + i % 7 * 40), "en", "abc"[i % 3]) for i in range(600)], SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    wanted = [r.doc_id for r in mixed.orderBy("slot", "place", "doc_id").collect()]
    stored = written(mixed.repartition(5, "doc_id"), "mixed")
    encoded = corpus_pipeline.encode_texts(spark, stored, "")
    assert [r.doc_id for r in encoded.collect()] == wanted
    assert [r.doc_id for r in written(encoded, "encoded").orderBy("slot", "place", "doc_id").collect()] == wanted


def test_rejected_rows_go_even_if_their_id_repeats(spark):
    good = "It was the first of the days that the people of the town had to go to the river and back. " * 2
    good += " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "en", "a"), (1, "too short", "en", "a"), (2, None, None, None)], SCHEMA).withColumn("document", F.lit(1))
    left = corpus_pipeline.drop_rejected(spark, docs, "")
    assert left.columns == docs.columns and [(r.doc_id, r.text) for r in left.collect()] == [(1, good)]


def test_near_copies_are_found_before_texts_move(spark):
    # What is left to run joins the texts with the kept ids and does not search any more.
    docs = spark.createDataFrame([(i, f"word{i} and some more words of text number {i}") for i in range(20)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert plan(left).count("Join type:") == 1 and left.count() == 20


def test_pairs_are_found_before_their_differences_move(spark, monkeypatch):
    steps = {}

    def recorded(frame, name):
        steps[name] = plan(frame)
        return written(frame, name)

    monkeypatch.setattr(shingle_join, "written", recorded)
    text = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(text[:i * 9] + [f"other{i}"] + text[i * 9:])) for i in range(6)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    # Shingles are exploded to find the pairs; the step that fetches whole differences starts from written pairs.
    assert "Generate" in steps["open-pairs"] and "Generate" not in steps["similar-links"]


def test_search_removes_its_large_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (2, "another text of the same id"), (3, None)], "doc_id long, text string")
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    found = shingle_join.similar_documents(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (2, 2), (3, 3)]
    left = {x.rsplit("-", 1)[0] for x in set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before}
    assert "similar-links" in left and not left & {"shingle-sketches", "shingle-sets", "open-sets"}


def test_possibly_among_keeps_all_keys_and_few_others(spark):
    frame = spark.range(20_000).selectExpr("id", "id % 7 as part", "'text' as text")
    keys = frame.where("id % 10 = 3").select("id", "part")
    kept = [r.id for r in possibly_among(frame, keys, ["id", "part"]).collect()]
    assert len(set(kept)) == len(kept) < 4_000 and {i for i in range(20_000) if i % 10 == 3} <= set(kept)
    assert possibly_among(frame, keys.limit(0), ["id", "part"]).count() == 0
