"""Fingerprints that stay alike when a part of a text changes.

A fingerprint keeps what is improbable in a text.  Every window of 64 bytes
has an entropy; how rare that value is among all windows of the corpus
ranks the window.  A window that is the rarest of many ranges of
neighbouring windows is a feature.  The features go in text order into
Bloom filters, a new one each time the last is full, so an edit touches
only the filters of its place.  Two fingerprints are compared by the bits
that their filters share beyond chance.

A brief text has too few such windows, so all of its short windows are
features too, in filters of their own.  Texts of a middle length have both
kinds, and any two texts are compared by a kind that both of them have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.words import prefix_hashes, slices, text_column

WINDOW = 64
#: Neighbouring windows that compete, and how many ranges a feature must win; fewer in texts under BRIEF bytes.
RANGE, WINS, BRIEF_WINS, BRIEF = 64, 32, 4, 1024
#: Texts of at least LONG bytes have features of WINDOW bytes, those under BRIEF have all windows of SHORT_WINDOW bytes.
LONG, SHORT_WINDOW = 4 * WINDOW, 8
#: Entropy is told apart in steps of 6 bits / 1000; flatter windows than this are never features.
STEPS, FLAT = 1000, 100
FILTER_BITS, FILTER_FEATURES, HASHES = 1024, 80, 5
SLICE = 1 << 17
#: Bytes of text in a run of neighbouring documents, which one task compares.
RUN_BYTES = 128 << 20
_N = np.arange(WINDOW + 1)
_WEIGHT = np.round(_N * np.log2(np.maximum(_N, 1)) * (1 << 20)).astype(np.int64)
_MORE = np.diff(_WEIGHT)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of the bytes from each position on, 0 to STEPS for no and for all different ones.

    Sliding by one byte changes two counts, so counting equal bytes within
    reach of each position gives all windows at once.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for shift in range(1, WINDOW):
        equal = (data[shift:] == data[:-shift]).view(np.uint8)
        before[shift:] += equal
        after[:-shift] += equal
    total = np.cumsum(_MORE[before])
    total[WINDOW:] -= np.cumsum(_MORE[after])[:n - WINDOW]
    bits = np.log2(WINDOW) - total[WINDOW - 1:] / (WINDOW << 20)
    return np.round(bits * (STEPS / np.log2(WINDOW))).astype(np.int64)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _within(offsets: np.ndarray, reach: int, n: int) -> np.ndarray:
    """Whether ``reach`` positions from each one on lie in one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + reach <= ends


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy value by how many windows of all texts have it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(STEPS + 1, np.int64)
        for batch in batches:
            texts = text_column(batch.column("text"))
            for a, b in slices(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]), SLICE):
                data, offsets = _joined([t.as_buffer().to_pybytes() for t in texts.slice(a, b - a)])
                found = entropies(data)
                seen += np.bincount(found[_within(offsets, WINDOW, len(found))], minlength=STEPS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS + 1)), pa.array(seen)], ["entropy", "windows"])

    # One number for each of the entropy steps.
    rows = docs.select("text").mapInArrow(count, "entropy long, windows long").groupBy("entropy").agg(F.sum("windows")).collect()
    seen = np.zeros(STEPS + 1, np.int64)
    for entropy, windows in rows:
        seen[entropy] = windows
    ranks = np.empty(STEPS + 1, np.int64)
    ranks[np.argsort(seen, kind="stable")] = np.arange(STEPS + 1)
    ranks[:FLAT] = STEPS + 1
    return ranks


def _chains(doc: np.ndarray, features: np.ndarray, texts: int) -> list[bytes]:
    """Each text's features in its filters, one after another; ``doc`` names the text of each feature."""
    counts = np.bincount(doc, minlength=texts)
    filters = np.concatenate([[0], np.cumsum(-(-counts // FILTER_FEATURES))])
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    row, bits = filters[doc] + nth // FILTER_FEATURES, np.zeros((filters[-1], FILTER_BITS), bool)
    for i in range(HASHES):
        bits[row, (features >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(filters[:-1], filters[1:])]


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The number of filters for short windows, these, and those for long ones; an empty text has none.

    A text without any feature has itself as its only one.
    """
    data, offsets = _joined(texts)
    size = np.diff(offsets)
    rank = ranks[entropies(data)]
    n = len(rank) - RANGE + 1
    place = np.zeros(0, np.int64)
    if n > 0:
        rarest = (rank << 40) | np.arange(len(rank))
        width = 1
        while width < RANGE:
            rarest = np.minimum(rarest[:-width], rarest[width:])
            width *= 2
        rarest = rarest[:n][_within(offsets, WINDOW + RANGE - 1, n)]
        start = np.flatnonzero(np.concatenate([[True], rarest[1:] != rarest[:-1]])) if len(rarest) else place
        wins = np.diff(np.append(start, len(rarest)))
        won = wins >= BRIEF_WINS
        rarest, wins = rarest[start[won]], wins[won]
        place = rarest & ((1 << 40) - 1)
        length = size[np.searchsorted(offsets, place, side="right") - 1]
        place = place[(rarest >> 40 <= STEPS) & ((wins >= WINS) | (length < BRIEF)) & (length >= LONG)]

    def chains(first: np.ndarray, reach: int, own: np.ndarray) -> list[bytes]:
        """Filters of the windows from ``first`` on, for the texts marked ``own``."""
        doc = np.searchsorted(offsets, first, side="right") - 1
        bare = np.flatnonzero((np.bincount(doc, minlength=len(texts)) == 0) & own)
        doc, first, last = (np.concatenate(x) for x in ((doc, bare), (first, offsets[bare]), (first + reach, offsets[bare + 1])))
        order = np.argsort(doc, kind="stable")
        return _chains(doc[order], prefix_hashes(data, first[order], last[order]), len(texts))

    brief = size < BRIEF
    small = np.flatnonzero(np.repeat(brief, size) & _within(offsets, SHORT_WINDOW, len(data)))
    short, long = chains(small, SHORT_WINDOW, brief & (size > 0)), chains(place, WINDOW, ~brief)
    return [bytes([len(s) * 8 // FILTER_BITS]) + s + l if s or l else b"" for s, l in zip(short, long)]


def likeness(a: bytes, b: bytes) -> float:
    """0 for filters that share no more bits than chance has it, 1 for equal or contained ones.

    Filters for short windows are compared where both have some, else those
    for long ones.  Each filter of the shorter chain counts with its best match
    in the other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    ends = [1 + f[0] * FILTER_BITS // 8 for f in (a, b)]
    kind = [f[1:end] for f, end in zip((a, b), ends)] if a[0] and b[0] else [f[end:] for f, end in zip((a, b), ends)]
    if not all(kind):
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(f, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32)
            for f in sorted(kind, key=len))
    sizes, others = x.sum(1)[:, None], y.sum(1)[None, :]
    least, chance = np.minimum(sizes, others), sizes * others / FILTER_BITS
    shared = (x @ y.T - chance) / np.maximum(least - chance, 1)
    return float(np.clip(shared.max(1), 0, 1).mean())


def _compared(texts: list[str], following: list[str], ranks: np.ndarray) -> dict[str, list]:
    """Fingerprints of texts and of their edited forms, and how alike they are."""
    edited = [t[:len(t) - len(t) // 3] + f[:len(t) // 3] for t, f in zip(texts, following)]
    prints: dict[str, bytes] = dict.fromkeys([*texts, *following, *edited], b"")
    todo = list(prints)
    encoded = [t.encode() for t in todo]
    for a, b in slices(np.array([len(t) for t in encoded]), SLICE):
        prints.update(zip(todo[a:b], fingerprints(encoded[a:b], ranks)))
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [prints[t] for t in texts], "edited_fingerprint": [prints[t] for t in edited],
        "near_edited": [likeness(prints[t], prints[e]) for t, e in zip(texts, edited)],
        "near_next": [likeness(prints[t], prints[f]) for t, f in zip(texts, following)],
    }


_TYPES = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.binary(), "edited_fingerprint": pa.binary(),
          "near_edited": pa.float64(), "near_next": pa.float64()}
_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def _run_of(place: Column, cuts: list[int]) -> Column:
    """How many cuts lie at or below a place: first whole stretches of them are counted, then those of one stretch."""
    if not cuts:
        return F.lit(0)
    width = int(len(cuts) ** 0.5) + 1
    stretches = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    longs = "array<bigint>"
    begun = F.size(F.filter(F.lit([s[0] for s in stretches]).cast(longs), lambda c: c <= place))
    within = F.filter(F.try_element_at(F.array(*(F.lit(s).cast(longs) for s in stretches)), begun), lambda c: c <= place)
    return F.when(begun == 0, 0).otherwise((begun - 1) * width + F.size(within)).cast("int")


def with_following(docs: DataFrame) -> DataFrame:
    """``doc_id, text, run, last``: documents in runs by falling id, sorted within each partition.

    Each run ends with a copy of the next run's first document, marked
    ``last``; the very last run ends with the first document of all.  So
    every document is directly before the one that follows it, though no
    task sees more than its own runs.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RUN_BYTES))
    place = F.coalesce(-F.col("doc_id").cast("long"), F.lit(2**63 - 1).cast("long"))
    placed = docs.select("doc_id", "text", place.alias("place"))
    cuts = sorted(set(placed.select(F.percentile_approx("place", [i / runs for i in range(1, runs)] or [0.5], max(10_000, 4 * runs))).first()[0] or []))
    placed = placed.withColumn("run", _run_of(F.col("place"), cuts))
    # One row for each run: its first place, and the run before, which ends with that document.
    starts = sorted(tuple(r) for r in placed.groupBy("run").agg(F.min("place")).collect())
    if not starts:
        return placed.select("doc_id", "text", "run", F.lit(False).alias("last"))
    before = docs.sparkSession.createDataFrame(
        [(first, run) for (_, first), (run, _) in zip(starts, [starts[-1], *starts[:-1]])], "first long, before int")
    firsts = placed.join(F.broadcast(before), F.col("place") == F.col("first")).groupBy("place", "before").agg(
        F.min(F.coalesce("text", F.lit(""))).alias("text"))
    ends = firsts.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", "place",
                         F.col("before").alias("run"), F.lit(True).alias("last"))
    return placed.withColumn("last", F.lit(False)).unionByName(ends).repartition(runs, "run").sortWithinPartitions(
        "run", "last", "place", F.coalesce("text", F.lit(""))).select("doc_id", "text", "run", "last")


def edit_robustness(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """How alike each document's fingerprint stays when the text's last third is replaced.

    The new end is the beginning of the next document by falling ``doc_id``;
    after the last one comes the first.  ``near_next`` compares the document
    with that next one, for contrast.  A null text counts as empty, and a
    null id comes last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            texts = text_column(batch.column("text"))
            size = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
            for a, b in slices(size, SLICE):
                # The last row waits for the one that follows it.
                rows = pa.Table.from_batches([*held, batch.slice(a, b - a)])
                held = rows.slice(len(rows) - 1).to_batches()
                own, ends = text_column(rows["text"]).to_pylist(), rows["last"].to_pylist()
                asked = [i for i in range(len(own) - 1) if not ends[i]]
                if asked:
                    found = _compared([own[i] for i in asked], [own[i + 1] for i in asked], shared.value)
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].take(asked).combine_chunks(), *(pa.array(found[c], t) for c, t in _TYPES.items())],
                        ["doc_id", *_TYPES])

    return with_following(docs).mapInArrow(compare, f"doc_id {kind}, {_COLUMNS}")
