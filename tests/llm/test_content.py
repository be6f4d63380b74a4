"""Token operators, page text, languages, fingerprints and vector search."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus import documents, empty, prose, texts
from leadsmith.llm import fingerprints, html_text, language, nearest, packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids(tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    return {3 * i: plain.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}


def _fewest(pieces, capacity):
    """The fewest sequences for some pieces, by trying every place for each."""
    best = len(pieces)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(pieces):
            best = len(free)
            return
        for k in {f: k for k, f in enumerate(free) if f >= pieces[i]}.values():
            place(i + 1, [f - pieces[i] * (j == k) for j, f in enumerate(free)])
        place(i + 1, [*free, capacity - pieces[i]])

    pieces = sorted(pieces, reverse=True)
    place(0, [])
    return best


def test_plans_match_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(150):
        pieces = [rng.randint(4, 22) for _ in range(rng.randint(1, 10))]
        plan = packing.plan_sequences(Counter(pieces), 30)
        assert Counter(x for f in plan for x in f.lengths for _ in range(f.times)) == Counter(pieces)
        assert all(sum(f.lengths) <= 30 for f in plan) and sum(f.times for f in plan) == _fewest(pieces, 30)
    # Here the longest pieces first would need a fourth sequence.
    pieces = Counter([27, 24, 21, 16, 10, 8, 7, 6])
    assert [sum(f.times for f in plan) for plan in (packing.best_fit(pieces, 40), packing.plan_sequences(pieces, 40))] == [4, 3]


def test_dominated_fillings_are_left_out():
    assert packing.completions({7: 1, 6: 1}, 10, 4, 200) == [(7,)]
    assert packing.completions({6: 2, 4: 1, 3: 1}, 10, 4, 200)[0] == (6, 4)


def test_packing_is_an_exact_round_trip(spark, tokenizer, ids):
    rows = packing.pack(documents(spark), tokenizer, capacity=256).collect()
    last = max(ids)
    assert Counter(r.doc_id for r in rows)[last] == 2 * -(-(len(ids[last]) + 1) // 256)
    for r in rows:
        piece = np.array([*ids[r.doc_id], 1], "<u4")[r.start:r.start + r.length]
        assert (r.start, len(piece), zlib.crc32(piece.tobytes())) == (256 * r.piece, r.length, r.ids_crc32)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    # No more sequences than when each piece, the longest first, goes where it fits first.
    free = []
    for n in sorted((r.length for r in rows), reverse=True):
        place = next((i for i, room in enumerate(free) if room >= n), None)
        if place is None:
            free.append(256 - n)
        else:
            free[place] -= n
    assert max(sequences.values()) <= 256 and len(sequences) <= len(free)
    assert packing.pack(empty(spark), tokenizer).count() == 0


def test_bin_completion_beats_longest_first(spark):
    counts = {6: 2, 5: 2, 4: 2, 3: 2, 2: 2}
    plan = packing.plan_sequences(counts, capacity=10)
    used = Counter()
    for f in plan:
        assert sum(f.lengths) <= 10
        for x in f.lengths:
            used[x] += f.times
    assert used == counts and sum(f.times for f in plan) == 4


def test_context_limits(spark, tokenizer, ids):
    lengths = [*map(len, ids.values()), len(ids[max(ids)])]
    rows = tokens.length_totals(tokens.length_histogram(documents(spark), tokenizer)).collect()
    assert {r.n_tokens: r.docs for r in rows} == Counter(lengths)
    for r in rows:
        kept = sum(min(n, r.n_tokens) for n in lengths)
        assert (r.docs_longer, r.tokens_kept, r.tokens_cut) == (sum(n > r.n_tokens for n in lengths), kept, sum(lengths) - kept)
        assert r.share_within == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert tokens.length_totals(tokens.length_histogram(empty(spark), tokenizer)).count() == 0


ARTICLE = "<h1>Head &amp; line</h1><p>First  <b>long</b><br>paragraph of text.<p>Second one, <a href=x>linked</a> once.</p>"
TEXT = "Head & line\nFirst long paragraph of text.\nSecond one, linked once."


@pytest.mark.parametrize("html, text", [
    (f"<title>t</title><nav><a>Home</a></nav><article>{ARTICLE}</article><footer>c</footer>", TEXT),
    (f"<body><div class='site-header menu'>m</div><div id=content>{ARTICLE}</div><div class=sidebar>s</div>", TEXT),
    (f"<main><div class='cookie-notice'>ok?</div>{ARTICLE}<form>mail</form><section id=comments>me too</section></main>", TEXT),
    (f"<div>{ARTICLE}</div><ul><li><a>one link</a><li><a>another</a></ul><script>x='<p>no</p>'</script>", TEXT),
    ("plain text", "plain text"), ("<p>", ""), ("", ""), (None, ""), ("<p>a</p>" * 3000, "\n".join("a" * 3000)),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "A paragraph of the article tells its story at some length, as running text does, with clauses and commas."
STORY = f"<p>{LONG}</p><p>{LONG} {LONG}</p><p>Short one.</p><p>{LONG}</p>"
STORY_TEXT = f"{LONG}\n{LONG} {LONG}\nShort one.\n{LONG}"


@pytest.mark.parametrize("html, text", [
    (f"<div>Our terms have changed.</div><div><h1>Head</h1><div>{STORY}</div></div><div><div>Ann</div><div>Nice, thanks!</div></div>"
     "<div>Copyright Example Ltd</div>", f"Head\n{STORY_TEXT}"),
    (f"<div><section><h2>One</h2>{STORY}</section><section><h2>Two</h2><p>{LONG}</p></section></div><div>Imprint</div>",
     f"One\n{STORY_TEXT}\nTwo\n{LONG}"),
    (f"<div>Our terms have changed.</div><div>{LONG}<br>{LONG}<br>{LONG}</div><div>Imprint</div>", f"{LONG} {LONG} {LONG}"),
])
def test_main_text_of_pages_that_name_nothing(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (f"<article>{STORY}<section id='related-work'><h2 id='social-history'>Social history</h2><p>{LONG}</p></section>"
     "<section id='oatmeal-cookies'><ul><li>oats<li>flour</ul></section><div class='share-buttons'><a>Send</a></div></article>",
     f"{STORY_TEXT}\nSocial history\n{LONG}\noats\nflour"),
    (f"<article>{STORY}<div class='notice'><p>{LONG}</p></div></article>", f"{STORY_TEXT}\n{LONG}"),
    (f"<form id=page><div>Buy now</div><div>{STORY}</div><div class=comments><p>{LONG}</p></div></form>", STORY_TEXT),
    (f"<form><main>{STORY}</main></form>", STORY_TEXT),
])
def test_main_text_in_parts_with_telling_names(html, text):
    assert html_text.main_text(html) == text


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{ARTICLE}</article>", "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.page_texts(pages).collect())) == [(1, "u", TEXT, len(TEXT)), (2, None, "", 0)]
    assert html_text.page_texts(pages.limit(0)).count() == 0


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.with_language(docs.where(held_out), language.train(docs.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    model = language.train(documents(spark))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language.with_language(documents(spark), model).collect()}
    assert [rows[d][0] for d in (0, 3, 6, 9)] == ["und", "und", "und", "en"] and all(0 <= s <= 1 for _, s in rows.values())
    assert language.train(empty(spark)) is None and language.with_language(empty(spark), model).count() == 0


def test_entropy_of_every_window():
    data = np.random.default_rng(1).integers(97, 112, 400).astype(np.uint8)
    for i, got in enumerate(fingerprints.entropies(data)):
        counts = Counter(data[i:i + 64].tolist()).values()
        assert abs(got - sum(-n / 64 * math.log2(n / 64) for n in counts) / 6 * 1000) <= 0.51


def test_fingerprints_survive_an_edit(spark):
    rng = random.Random(5)
    given = [prose(rng, 20 + 15 * i) for i in range(40)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(given)]).dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.edit_robustness(docs, fingerprints.entropy_ranks(docs)).collect()}
    for i, text in enumerate(given):
        k = len(text) // 3
        edited = text[:len(text) - k] + given[i - 1][:k]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i].near_edited > rows[i].near_next + 0.2


def test_a_few_bytes_less_make_no_difference_at_any_length():
    rng, ranks = random.Random(8), np.random.default_rng(8).permutation(fingerprints.STEPS + 1)
    lengths = [*range(20, 700, 7), *range(990, 1060, 5), 2000, 5000]
    text = prose(rng, 2000).encode()
    own, less, other = (fingerprints.fingerprints([t[:n - k] for n in lengths], ranks) for t, k in ((text, 0), (text, 10), (text[::-1], 0)))
    near = {n: fingerprints.likeness(a, b) for n, a, b in zip(lengths, own, less)}
    assert min(near.values()) > 0.7 and np.mean(list(near.values())) > 0.95, near
    assert max(map(fingerprints.likeness, own, other)) < 0.3


@pytest.mark.parametrize("cuts", [[], [5], [1, 4, 9], list(range(0, 300, 3))])
def test_runs_by_their_cuts(spark, cuts):
    rows = spark.range(-5, 310).select("id", fingerprints._run_of(F.col("id"), cuts).alias("run")).collect()
    assert all(r.run == sum(c <= r.id for c in cuts) for r in rows)


def test_fingerprints_of_odd_texts(spark):
    docs = documents(spark)
    ranks = fingerprints.entropy_ranks(docs)
    rows = fingerprints.edit_robustness(docs, ranks).collect()
    own = {}
    for r in rows:
        text = texts()[r.doc_id // 3] or ""
        assert own.setdefault(text, r.fingerprint) == r.fingerprint and bool(text) == bool(r.fingerprint)
    assert len(rows) == len(texts()) + 1 and fingerprints.edit_robustness(empty(spark), ranks).count() == 0


@pytest.mark.parametrize("shard_rows, leaf_rows, splits", [(16_384, 512, 12), (40, 8, 12), (10, 4, 1)])
def test_top_products_match_a_full_product(spark, monkeypatch, shard_rows, leaf_rows, splits):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(nearest, "MOST_SPLITS", splits)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6) / 3]) for i in range(150)]
    rows[10:30] = [(i, rows[10][1]) for i in range(10, 30)]
    good = {i: np.floor(64 * np.float32(v).astype(float)) for i, v in rows}
    odd = [(200, None), (205, [1.0, None]), (210, [float("nan")] * 6), (215, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").select(
        "vec_id", nearest.scaled(F.col("embedding")).alias("vector"))
    want = []
    for q in range(0, 150, 5):
        ranked = sorted((-int(good[q] @ good[i]), i) for i in good if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, nearest.top_products(vectors, F.col("vec_id") % 5 == 0, k=4).collect())) == want
    assert nearest.top_products(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_queries_skip_cells_that_cannot_improve_their_result(spark):
    # Scores in the first box are at most 20 for the query (1, 1), in the second 4, in the third 10.
    cells = [{"cell": 3, "low": [5.0, 5.0], "high": [10.0, 10.0]}, {"cell": 5, "low": [0.0, 0.0], "high": [2.0, 2.0]},
             {"cell": 8, "low": [-9.0, 0.0], "high": [0.0, 10.0]}]
    queries = spark.createDataFrame([(1, [1.0, 1.0], 10), (2, [1.0, 1.0], 11), (3, [-1.0, 0.0], 0), (4, [1.0, 1.0], -5)],
                                    "vec_id long, vector array<double>, least long")
    visits = sorted((r.vec_id, r.cell) for r in nearest.with_cells_to_visit(queries, cells, 2, only_best=False).collect())
    assert visits == [(1, 3), (1, 8), (2, 3), (3, 5), (3, 8), (4, 3), (4, 5), (4, 8)]
    best = sorted((r.vec_id, r.cell) for r in nearest.with_cells_to_visit(queries, cells, 2, only_best=True).collect())
    assert best == [(1, 3), (2, 3), (3, 8), (4, 3)]


def test_median_splits_give_cells_of_like_size():
    points = np.random.default_rng(4).normal(size=(4000, 5))
    cells = nearest.cell_numbers(points, *nearest.median_splits(points[:800], 3))
    assert len(np.bincount(cells)) == 8 and np.bincount(cells).min() > 300
    same = nearest.cell_numbers(np.ones((50, 5)), *nearest.median_splits(np.ones((9, 5)), 3))
    assert len(set(same)) == 1
    leaf = nearest.leaf_numbers(points, 100)
    assert np.bincount(leaf).max() <= 100
