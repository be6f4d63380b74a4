"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus import SYLLABLES, documents, empty
from leadsmith.llm import spelling


def _variants(counts, times=2):
    letters = sorted({c for w in counts for c in w})

    def near(w):
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        made = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
        return {x for x in made if x in counts and x != w}

    out = {}
    for w, n in counts.items():
        found = near(w)
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= times * n else None
        out[w] = (form, n, len(found), form and counts[form])
    ends = {}
    for w in counts:
        ends[w] = w
        while out[ends[w]][0]:
            ends[w] = out[ends[w]][0]
    return {w: (f, ends[w], n, k, fn) for w, (f, n, k, fn) in out.items()}


def _vocabulary(seed, n):
    """Words that share many grams, and misspelt forms of them."""
    rng = random.Random(seed)
    made = {"".join(rng.choices(SYLLABLES[:9], k=rng.randint(2, 5))) for _ in range(n)} | {"ababa" + "ab" * i for i in range(9)}
    for w in sorted(made)[::2]:
        i, c = rng.randrange(len(w)), rng.choice("abcé")
        made |= {w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:], c + w, w + c}
    return {w: 3 + int(rng.paretovariate(0.4)) % 5000 for w in sorted(made) if len(w) >= 5}


@pytest.mark.parametrize("common, part", [(2, 3), (32, 10_000)])
def test_variants_match_all_pairs(spark, monkeypatch, common, part):
    for name, value in (("COMMON", common), ("PART_WORDS", part), ("BLOCK_WORDS", 300)):
        monkeypatch.setattr(spelling, name, value)
    counts = _vocabulary(common, 700)
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = _variants(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    assert any(f and root != f for f, root, *_ in want.values())


def test_alike_words_share_a_gram():
    counts = _vocabulary(5, 3000)
    grams = Counter(g for w in counts for g in spelling._framed_grams(w))
    for least in (1, 5, 40):
        common = {g: n for g, n in grams.items() if n > least}
        rng = random.Random(least)
        for w in rng.sample(sorted(counts), 600):
            i, c = rng.randrange(len(w) + 1), rng.choice("abcdefé")
            for other in (w[:i] + c + w[i:], w[:i] + c + w[i + 1:], w[:i] + w[i + 1:]):
                assert set(spelling.signature(w, common)) & set(spelling.signature(other, common)), (w, other)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    rows = [(1, "Éclair éclair ÉCLAIR,Hello hello-HELLO × naïve1naïve naïve", "en", "s"), (2, None, "en", "s"), (3, "abcd " * 9 + "x" * 50_000, "en", "s")]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, *_ in rows + rows[-1:] for w in re.findall("[A-Za-zÀ-ÿ]{5,}", t or ""))
    assert {r.word: r.n for r in spelling.word_counts(documents(spark, rows), least=1).collect()} == want
    assert {r.word for r in spelling.word_counts(documents(spark, rows)).collect()} == {w for w, n in want.items() if n >= 3}


def test_variants_of_nothing(spark):
    assert spelling.variants(spelling.word_counts(empty(spark))).count() == 0
