"""Spelling variants: words that differ by one letter, grouped around the commonest.

Similar words are found with an index of grams of variable length.  A gram
that more than a few words have is extended, so the dictionary of frequent
grams tells how far to read from any letter of a word, to the right and to
the left.  One edit can only change the grams that contain its place; their
largest number is the word's bound.  Two words one edit apart therefore
share one of the rarest ``bound + 1`` grams of each, and only the lists of
those are merged.  Each pair that meets there is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.memory import tidy
from leadsmith.llm.staging import staged

LETTERS = "[A-Za-zÀ-ÿ]"
#: Lengths at which a gram may end; a gram that reaches the end of its word ends there.
LENGTHS = (2, 4, 6, 8)
#: A gram of more words than this is extended.
COMMON = 32
#: Words whose grams are looked up together, distinct words held before counts are passed on, and words of a list for each part.
BLOCK_WORDS, HELD_WORDS, PART_WORDS = 10_000, 200_000, 10_000


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: the runs of ``shortest`` letters or more that occur at least ``least`` times.

    A-Z are lower-cased, other letters are not.  A null text has no words.
    """
    pattern = re.compile(LETTERS + "{%d,}" % shortest)
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([w.translate(lower) for w in seen], pa.string()), pa.array(seen.values(), pa.int64())],
                                               ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                seen.update(map(re.Match.group, pattern.finditer(text.as_py() or "")))
                if len(seen) > HELD_WORDS:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(tidy(count), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def _framed_grams(word: str) -> set[str]:
    """Every gram that could be read in a word between its marks ``^`` and ``$``."""
    framed, n = f"^{word}$", len(word) + 2
    inner = {framed[i:i + q] for q in LENGTHS for i in range(n - q + 1)}
    ends = range(2, min(LENGTHS[-1], n))
    return inner | {framed[:q] for q in ends} | {framed[-q:] for q in ends}


def signature(word: str, common: dict[str, int]) -> list[str]:
    """The rarest grams of a word, one more than an edit can change.

    ``common`` has the frequent grams and how many words have them.
    """
    framed, n = f"^{word}$", len(word) + 2
    grams, change = [], [0] * (n + 1)
    for at in range(1, n - 1):
        for step, name in ((1, ">"), (-1, "<")):
            for q in LENGTHS:
                begin, end = (at, min(at + q, n)) if step > 0 else (max(at + 1 - q, 0), at + 1)
                gram = framed[begin:end]
                if gram not in common or end - begin < q:
                    break
            grams.append((common.get(gram, 0), gram, name, begin))
            change[begin] += 1
            change[end] -= 1
    bound = through = 0
    for c in change[1:n - 1] if not change[0] else [change[0] + change[1], *change[2:n - 1]]:
        through += c
        bound = max(bound, through)
    return list(dict.fromkeys(gram + name for _, gram, name, _ in sorted(grams)[:bound + 1]))


def _block_grams(words: pa.Table) -> pa.Table:
    seen: Counter[str] = Counter()
    for word in words["word"].to_pylist():
        seen.update(_framed_grams(word))
    return pa.table({"block": pa.array([words["block"][0].as_py()] * len(seen), pa.int32()),
                     "gram": pa.array(seen, pa.string()), "words": pa.array(seen.values(), pa.int64())})


def _block_signatures(words: pa.Table, common: pa.Table) -> pa.Table:
    known = dict(zip(common["gram"].to_pylist(), common["words"].to_pylist()))
    found = [signature(word, known) for word in words["word"].to_pylist()]
    rows = pa.array([i for i, grams in enumerate(found) for _ in grams], pa.int64())
    grams = [g for own in found for g in own]
    return pa.table({"word": words["word"].take(rows), "n": words["n"].take(rows), "gram": pa.array(grams, pa.string()),
                     "parts": pa.array([known.get(g[:-1], 0) // PART_WORDS + 1 for g in grams], pa.int32())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` of each word and each other word one inserted, deleted or replaced letter away.

    ``words`` has distinct words and ``n``.
    """
    blocks = max(1, -(-words.count() // BLOCK_WORDS))
    dealt = words.select("word", "n", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("block"))
    grams = staged(dealt.groupBy("block").applyInArrow(tidy(_block_grams), "block int, gram string, words long"), "grams", narrow=True)
    common = grams.groupBy("gram").agg(F.sum("words").alias("words")).where(F.col("words") > COMMON)
    # Each block gets its own grams of the dictionary: a gram has one row for each block, however many words have it.
    own = grams.select("block", "gram").join(common, "gram")
    keys = staged(dealt.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
        tidy(_block_signatures), "word string, n long, gram string, parts int"), "grams", narrow=True)
    size = F.length("word")
    # A long list is merged in parts: a word on one side is in one part, on the other in all.
    left = keys.select("gram", F.col("word").alias("a"), F.col("n").alias("a_n"), size.alias("size"),
                       F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"))
    right = keys.select("gram", F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        size.alias("b_size")).withColumn("size", F.explode(F.array("b_size", F.col("b_size") - 1)))
    alike = left.join(right, ["gram", "size", "part"]).where(
        ((F.col("b_size") > F.col("size")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = staged(alike.select("a", "a_n", "b", "b_n").distinct(), "near-words", narrow=True)
    return pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``form`` from each word ends; forms must not run in a circle.

    Each step doubles how far a word looks along its chain.
    """
    now = staged(forms.select("word", F.col("form").alias("root")), "roots", narrow=True)
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "roots", narrow=True)
        if step.where("moved").isEmpty():
            return now
        now = step.drop("moved")


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all ``words``.

    ``form`` is the commonest word one letter away, the first in code-point
    order of equally common ones, if it is at least ``times`` as common;
    ``root`` is the end of the chain of forms, the word itself without one.
    """
    words = staged(words.select("word", "n"), "words", narrow=True)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n") >= times * F.col("n")
    found = staged(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")), "variants", narrow=True)
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
