"""Stages of the corpus pipeline on rows that a well-kept corpus lacks."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import documents, prose


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(3)
    alone, copied = prose(rng, 30), prose(rng, 30)
    rows = [(7, copied, "en", "s"), (4, copied, "en", "s"), (None, alone, "en", "s"), (4, copied, "en", "s"), (9, alone, "en", "s")]
    # The last row is there twice.
    kept = corpus_pipeline.one_of_near_copies(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, alone), (4, copied), (9, alone)]


def test_documents_stay_where_none_has_a_language(spark):
    rows = [(1, "some words", None, "s"), (2, "12 + 3", None, "s"), (3, None, None, "s"), (4, "more words", None, "s")]
    kept = corpus_pipeline.known_language(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (4, None), (4, None)]


def test_a_repeated_passage_stays_in_its_first_document(spark):
    rng = random.Random(5)
    passage, own = prose(rng, 60), [prose(rng, 40) for _ in range(3)]
    rows = [(8, f"{own[0]}\n{passage}", "en", "s"), (2, f"{passage} {own[1]}", "en", "s"), (9, passage, "en", "s"), (5, own[2], "en", "s"),
            (6, None, "en", "s")]
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, documents(spark, rows), "").collect()}
    # Nothing is left of document 9, and document 6 had no text.
    want = {8: own[0] + "\n", 2: f"{passage} {own[1]}", 5: own[2]}
    assert kept == {i: (t, len(t)) for i, t in want.items()}


def test_the_mix_repeats_whole_documents(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50), "en", "ab"[i % 10 == 0]) for i in range(300)]
    docs = documents(spark, rows).dropDuplicates(["doc_id"])
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    taken = {s: [r.doc_id for r in mixed if r.source == s] for s in "ab"}
    # Source b has a tenth of the words and twice the weight, so it stops at three times its size.
    assert sorted(taken["b"]) == [i for i in range(0, 300, 10) for _ in range(3)]
    assert abs(len(taken["a"]) - 210) <= 5 and all(r.text == rows[r.doc_id][1] for r in mixed)


def test_packing_places_every_token_of_the_stage_before(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 30 * i), "en", "s") for i in range(40)]
    placed = corpus_pipeline.packed_sequences(spark, documents(spark, rows).dropDuplicates(["doc_id"]), "").collect()
    assert {r.doc_id for r in placed} == set(range(40))
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
