"""Mixing, sharding, near copies and repeated passages against plain statements of their rules."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import documents, empty, texts, words
from leadsmith.llm import meeting, mixing, near_copies, queries, repeats, sharding
from leadsmith.llm.components import components


def _sized(docs):
    return docs.withColumn("size", mixing.word_count(F.col("text")))


def test_mix_reaches_its_targets(spark):
    sized = _sized(documents(spark))
    rows = mixing.mix(sized, mixing.source_rates(sized)).collect()
    assert [r.size for r in sorted(rows, key=lambda r: r.doc_id)] == [len(words(t)) for t in (*texts(), texts()[-1])]
    total = sum(r.size for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    order = sorted(targets, key=lambda s: (s is None, s))
    open_shares = {t / (1 + i % 3) for i, s in enumerate(order) for n, t in [targets[s]] if t < 3 * n}
    assert max(open_shares) == pytest.approx(min(open_shares))
    assert all(t <= 3 * n for n, t in targets.values()) and all(0 <= r.copies <= 3 for r in rows)
    assert mixing.repeated(mixing.mix(sized, mixing.source_rates(sized))).count() == sum(r.copies for r in rows)


def test_many_sources_are_joined_by_a_shuffle(spark, monkeypatch):
    sized = _sized(documents(spark))
    rates = mixing.source_rates(sized)
    want = Counter((r.doc_id, r.copies) for r in mixing.mix(sized, rates).collect())
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert Counter((r.doc_id, r.copies) for r in mixing.mix(sized, rates).collect()) == want


def test_mix_of_nothing(spark):
    sized = _sized(empty(spark))
    assert mixing.mix(sized, mixing.source_rates(sized)).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "the same text").otherwise(
        F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") % 7).cast("int"))).alias("text")).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_rows(docs, shards=7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    mean = sum(sizes.values()) / 7
    assert len(rows) == 4000 and len(sizes) == 7 and all(abs(n - mean) <= 0.03 * mean for n in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("rows_per_task", [5_000_000, 7])
def test_equal_texts_share_a_shard_if_they_fit(spark, sf001, monkeypatch, rows_per_task):
    monkeypatch.setattr(sharding, "TASK_ROWS", rows_per_task)  # few rows make several tasks sort a shard
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.document_shards(spark, sf001).collect()
    sizes, slots, groups, total = Counter(), {}, {}, 0
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 16
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        groups.setdefault(texts[r.doc_id], []).append(r)
        total += r["size"]
    assert len(rows) == len(texts) and set(sizes) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len({r.shard for r in g}) == 1 for g in groups.values() if sum(r["size"] for r in g) <= total / 40)
    assert all(abs(n - total / 40) <= 0.02 * total / 40 for n in sizes.values())


def test_shards_of_odd_rows(spark, scratch):
    rows = sharding.shard_rows(documents(spark), shards=5).collect()
    assert Counter(r.text_crc32 for r in rows) == Counter(zlib.crc32((t or "").encode()) for t in (*texts(), texts()[-1]))
    assert sharding.shard_rows(empty(spark), shards=5).count() == 0
    sharding.write_shards(documents(spark), scratch + "/shards", shards=5)
    assert spark.read.parquet(scratch + "/shards").count() == len(rows)


def _shingles(text, n):
    low = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(low[i:i + n]) for i in range(len(low) - n + 1)} or ({tuple(low)} if low else set())


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_match_all_pairs(spark, length, percent):
    sets = {3 * i: _shingles(t, length) for i, t in enumerate(texts())}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(documents(spark), length, percent).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_near_copies_are_named_by_their_least_id_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(meeting, "grouped", lambda docs: (docs.withColumn(meeting.GROUP, F.lit(0)), 1))
    rows = [(i, f"exact copy of text number {i % 2}", None, None) for i in range(9, 2, -1)]
    found = near_copies.near_copies(documents(spark, rows).coalesce(1), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 4 - i % 2 for i in range(3, 10)}


def test_alike_brief_sets_share_keys_that_both_keep():
    rng, bands = np.random.default_rng(4), near_copies.size_bands(80)

    def kept(own, other):
        shared = np.concatenate([k for k, _ in other])
        return {int(x) for k, need in own for x in np.sort(k[np.isin(k, shared)])[:max(np.isin(k, shared).sum() - need + 1, 0)]}

    for n in rng.integers(4, 10, 4_000):
        longer = rng.integers(0, 1 << 64, n, np.uint64)
        a, b = (near_copies.block_keys(np.sort(s), 80, bands) for s in (longer, longer[:-1] if n > 4 else longer))
        assert kept(a, b) & kept(b, a)


def test_near_copies_of_nothing(spark):
    assert near_copies.near_copies(empty(spark)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links.unionByName(links)).collect()} == {(i, 0) for i in range(1, 60)}


def _without_repeats(rows, window):
    first, out = {}, {}
    for d, t in rows:
        w = words(t)
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), d)
    for d, t in rows:
        w, gone = words(t), set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("window", [5, 13])
def test_repeated_passages_match_a_window_table(spark, window):
    want = _without_repeats([(3 * i, t) for i, t in enumerate(texts())], window)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(documents(spark), window).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    kept = {r.doc_id: r.text for r in repeats.without_repeats(documents(spark), window, keep_spaces=True).collect()}
    assert {d: " ".join(words(t)) for d, t in kept.items()} == {d: t for d, (_, _, t) in want.items()}
    assert all(kept[3 * i] == (t or "") for i, t in enumerate(texts()) if not want[3 * i][1])


def test_repeats_of_nothing(spark):
    assert repeats.without_repeats(empty(spark)).count() == 0
