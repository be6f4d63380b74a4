"""Phrases whose words occur together more often than apart.

Every word starts a path of up to four words, which ends where its piece of
text ends.  A shard counts its paths in an acyclic automaton: states are kept
by levels, each arc with its word and with how many paths it leads to.  The
shards' automata are cut by prefix range and dealt out.  One task unites
the parts of a range; the sum of the weights below a state is how often its
phrase occurs.  Phrases that are frequent enough are then composed with all
counts, which gives the weights of the parts that each could be cut into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.memory import return_memory, tidy
from leadsmith.llm.staging import staged
from leadsmith.llm.words import prefix_hashes, slices, text_column

LONGEST = 4
#: Bytes of text whose words a task counts at once, and about as many bytes give a range its paths.
SHARD_BYTES, RANGE_BYTES = 4 << 20, 6 << 20
#: Bytes of text, and the least share of all, whose words tell where to cut the ranges.
SAMPLE_BYTES, SAMPLE_SHARE = 16 << 20, 1 / 64
#: Leading bits of each word's hash in the key that the ranges are cut by.
KEY_BITS = (24, 16, 12, 11)
#: Parts into which the phrases are dealt that look up one and the same word, pair or triple.
SALTS = (64, 8, 1)
SCALE = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_BREAK
_INSIDE[[0x20, 0x09]] = False
_PARTS = "lang string, range int, first binary, arcs array<binary>, paths array<binary>"


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[int, bytes]]:
    """Hash of each word, whether the next word is in the same piece, and the distinct words by their hash."""
    joined = np.frombuffer(b"\n".join(t.as_buffer().to_pybytes() for t in texts) + b"\n", np.uint8)
    data = _LOWER[joined]
    edges = np.flatnonzero(np.diff(_INSIDE[data].view(np.int8), prepend=0))
    start, end = edges[::2], edges[1::2]
    breaks = np.cumsum(_BREAK[data])
    follow = np.append(breaks[end[:-1] - 1] == breaks[start[1:]], False) if len(start) else np.zeros(0, bool)
    raw, code = data.tobytes(), np.maximum(prefix_hashes(data, start, end), 1)
    known, at = np.unique(code, return_index=True)
    return code, follow, {c: raw[a:b] for c, a, b in zip(known.tolist(), start[at].tolist(), end[at].tolist())}


def _paths(code: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paths as columns of word codes, 0 after the end, in order; and how often each occurs."""
    codes, ids = np.unique(code, return_inverse=True)
    codes, n = np.append(np.uint64(0), codes), len(code)
    ids, far = np.append(ids + 1, [0] * LONGEST).astype(np.uint32), np.append(follow, [False] * LONGEST)
    known, pair = np.unique((ids[:-1].astype(np.uint64) << np.uint64(32)) | np.where(far[:-1], ids[1:], np.uint32(0)), return_inverse=True)
    known, pair = np.append(np.uint64(0), known), (pair + 1).astype(np.uint32)
    third = far[:n] & far[1:n + 1]
    found, times = np.unique((pair[:n].astype(np.uint64) << np.uint64(32)) | np.where(third, pair[2:n + 2], np.uint32(0)), return_counts=True)
    del ids, pair
    paths = np.empty((LONGEST, len(found)), np.uint64)
    for i, half in enumerate((found >> np.uint64(32), found & np.uint64(0xFFFFFFFF))):
        words = known[half]
        paths[2 * i], paths[2 * i + 1] = codes[words >> np.uint64(32)], codes[words & np.uint64(0xFFFFFFFF)]
    return paths, times


def path_keys(codes: np.ndarray, fill: int = 0) -> np.ndarray:
    """A 63-bit key in the order of the leading words; ``fill`` stands for the words that are not there."""
    key = np.zeros(codes.shape[1], np.int64)
    for i, bits in enumerate(KEY_BITS):
        part = (codes[i] >> np.uint64(64 - bits)).astype(np.int64) if i < len(codes) else fill * ((1 << bits) - 1)
        key = (key << bits) | part
    return key


def _changes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each level, where sorted paths begin that have other words up to there than the ones before."""
    new = np.zeros(codes.shape[1], bool)
    new[:1] = True
    for column in codes:
        new[1:] |= column[1:] != column[:-1]
        yield np.flatnonzero(new)


def _automaton(codes: np.ndarray, times: np.ndarray) -> dict[str, list[bytes]]:
    """Arcs of each level in order, and how many paths lead through each; on the last level, how often."""
    arcs, through = [], []
    for column, begin in zip(codes, _changes(codes)):
        arcs.append(column[begin].tobytes())
        through.append(np.diff(np.append(begin, len(column))).astype(np.uint32).tobytes())
    return {"arcs": arcs, "paths": [*through[:-1], times.astype(np.uint32).tobytes()]}


def shard_counts(docs: DataFrame, cuts: list[int]) -> DataFrame:
    """The parts of each shard's automata, one for each language and prefix range."""

    def count(lang: str, held: list[tuple], text: dict[int, bytes]) -> Iterator[dict]:
        codes, times = _paths(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
        part = np.searchsorted(cuts, path_keys(codes), side="right")
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))  # paths are in order, and so are their ranges
        for a, b in zip(bounds[:-1], bounds[1:]):
            first = codes[0, a:b]
            words = [text[c] for c in first[np.flatnonzero(np.diff(first, prepend=np.uint64(0)))].tolist()]
            yield {"lang": lang, "range": int(part[a]), "first": b" ".join(words), **_automaton(codes[:, a:b], times[a:b])}

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {}
        text: dict[int, bytes] = {}  # each distinct word once, whatever its language
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while held:
                for row in count(*held.popitem(), text):
                    yield pa.RecordBatch.from_pylist([row], _SCHEMA)
            text.clear()
            return_memory()

        for batch in batches:
            langs = batch.column("lang")
            order = pc.sort_indices(langs)
            langs = langs.take(order).to_pylist()
            change = [i for i in range(1, len(langs)) if langs[i] != langs[i - 1]]
            for begin, stop in zip([0, *change], [*change, len(langs)]):
                own = order.slice(begin, stop - begin)
                sizes = pc.fill_null(pc.binary_length(batch.column("text")).take(own), 0).to_numpy()
                for a, b in slices(sizes):
                    # Texts are copied a slice at a time, never a whole batch.
                    code, follow, words = _read(text_column(batch.column("text").take(own.slice(a, b - a))))
                    if len(code):
                        held.setdefault(langs[begin], []).append((code, follow))
                        text.update(words)
                    size += int(sizes[a:b].sum())
                    if size >= SHARD_BYTES:
                        yield from flush()
                        size = 0
        yield from flush()

    return docs.mapInArrow(tidy(shards), _PARTS)


_SCHEMA = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("first", pa.binary()),
                     ("arcs", pa.list_(pa.binary())), ("paths", pa.list_(pa.binary()))])
_COUNTS = "lang string, words array<bigint>, times long, text string"


def _unite(parts: pa.Table, cuts: list[int], least: int) -> pa.Table:
    """Phrases of one language and range that occur ``least`` times, or may also occur in other ranges."""
    columns, times, text = [], [], {}
    for row in parts.to_pylist():
        arcs, through = [np.frombuffer(a, np.uint64) for a in row["arcs"]], [np.frombuffer(p, np.uint32) for p in row["paths"]]
        columns.append(np.stack([*(np.repeat(a, n) for a, n in zip(arcs[:-1], through[:-1])), arcs[-1]]))
        times.append(through[-1])
        text.update(zip(arcs[0].tolist(), row["first"].split(b" ")))
    codes, weight = np.concatenate(columns, axis=1), np.concatenate(times).astype(np.int64)
    order = np.lexsort(codes[::-1])
    codes, weight = codes[:, order], weight[order]
    words, sums, texts = [[]], [int(weight.sum())], [None]
    for level, begin in enumerate(_changes(codes)):
        phrase, total = codes[:level + 1, begin], np.add.reduceat(weight, begin)
        split = np.searchsorted(cuts, path_keys(phrase), side="right") != np.searchsorted(cuts, path_keys(phrase, 1), side="right")
        kept = (phrase[-1] > 0) & ((total >= least) | split)
        words += phrase[:, kept].T.astype(np.int64).tolist()
        sums += total[kept].tolist()
        texts += [text[w].decode() for w in phrase[0, kept].tolist()] if not level else [None] * int(kept.sum())
    return pa.table({"lang": pa.array([parts["lang"][0].as_py()] * len(sums), pa.string()), "words": pa.array(words, pa.list_(pa.int64())),
                     "times": pa.array(sums, pa.int64()), "text": pa.array(texts, pa.string())})


def range_cuts(docs: DataFrame) -> list[int]:
    """Keys that cut the paths into ranges of near equal size; they only balance the work."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES)
    if ranges < 2:
        return []

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch.column("text"))
            for a, b in slices(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])):
                code, follow, _ = _read(texts.slice(a, b - a))
                if len(code):
                    codes, times = _paths(code, follow)
                    yield pa.RecordBatch.from_arrays([pa.array(path_keys(codes))], ["key"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_SHARE + SAMPLE_BYTES / size), seed=0).mapInArrow(tidy(keys), "key long")
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(sample.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] or []))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, words, times, text`` of each phrase of up to four words that occurs ``least`` times in a language.

    ``words`` are hashes; ``text`` is there for single words only.  The phrase
    without words counts all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    cuts = range_cuts(docs)
    found = shard_counts(docs, cuts).groupBy("lang", "range").applyInArrow(
        tidy(lambda parts: _unite(parts, cuts, least)), _COUNTS)
    # Only phrases at the edge of a range have rows from more than one.
    return staged(found.groupBy("lang", "words").agg(F.sum("times").alias("times"), F.max("text").alias("text")).where(
        (F.col("times") >= least) | (F.size("words") == 0)), "phrases", narrow=True)


def _salt(words: Column, other: Column) -> Column:
    """The part in which ``other`` looks up the phrase ``words``."""
    return F.pmod(F.xxhash64(other), F.element_at(F.array(*map(F.lit, SALTS)), F.size(words))).cast("int")


def cohesion(counts: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, score`` of each phrase of two words or more, by its weakest cut.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts
    before and after the cut do; the score is ``a / (l + r)`` in units of half
    a millionth, rounded down.  The first of equally weak cuts counts.
    """
    size = F.size("words")
    whole = counts.where(size > 1).select("lang", "words", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    sides = {True: F.slice("words", F.lit(1), F.col("cut")), False: F.slice("words", F.col("cut") + 1, size - F.col("cut"))}
    asked = whole.select("*", F.inline(F.array(*(F.struct(F.lit(left).alias("left"), part.alias("part")) for left, part in sides.items())))).withColumn(
        "salt", _salt(F.col("part"), F.col("words")))
    known = counts.where(size.between(1, LONGEST - 1)).select("lang", F.col("words").alias("part"), "times", F.explode(F.sequence(
        F.lit(0), F.element_at(F.array(*map(F.lit, SALTS)), size) - 1)).alias("salt"))
    # Every known part has a row for each salt, far more than the size of the stored counts suggests: merged, never broadcast.
    cuts = asked.join(known.hint("merge"), ["lang", "part", "salt"]).groupBy("lang", "words", "a", "cut").agg(
        F.max(F.when(F.col("left"), F.col("times"))).alias("l"), F.max(F.when(~F.col("left"), F.col("times"))).alias("r"))
    exact = F.expr(f"cast((cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r) as long)")
    return cuts.withColumn("score", exact).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select(
        "lang", "words", "a", "least.l", "least.r", "least.score")


def without_parts(phrases: DataFrame, share: int = 80) -> DataFrame:
    """Drop each phrase that stands inside a longer one at least ``share`` percent of the time."""
    size = F.size("words")
    inner = phrases.where(size > 2).select("lang", F.col("a").alias("within"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(
            F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))).alias("words"))
    most = inner.groupBy("lang", "words").agg(F.max("within").alias("within"))
    return phrases.join(most, ["lang", "words"], "left").where(
        F.col("within").isNull() | (F.lit(100).cast("decimal(3,0)") * F.col("within") < F.lit(share).cast("decimal(3,0)") * F.col("a"))).drop("within")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased in A-Z; pieces end at ``.,;:!?`` and line ends.  A
    null language is ``und`` and a null text is empty.  ``n`` counts the words
    of the language.  Equal scores are ordered by ``a``, then by phrase.
    """
    counts = phrase_counts(docs, least)
    best = [F.desc("score"), F.desc("a")]
    # The texts of phrases are put together only for those that can be among the first.
    leading = staged(without_parts(staged(cohesion(counts), "phrases", narrow=True)).withColumn(
        "place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top), "phrases", narrow=True)
    words = counts.where(F.size("words") == 1).select("lang", F.col("words")[0].alias("word"), "text")
    spelled = leading.select("lang", "words", F.posexplode("words").alias("at", "word")).join(words, ["lang", "word"]).groupBy(
        "lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    sizes = counts.where(F.size("words") == 0).select("lang", F.col("times").alias("n"))
    return leading.join(spelled, ["lang", "words"]).join(sizes, "lang").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
