"""Packing documents into as few token sequences as possible.

Documents longer than a sequence are cut into full pieces first.  What is
left is bin packing, solved by bin completion: take the longest piece,
list the ways to fill the rest of its sequence that no other way
dominates, and branch on them, the least waste first.  A branch ends when
its waste rules out a result better than the best one so far.

Only the number of pieces of each length matters for that, and there are
never more lengths than tokens in a sequence.  The search therefore works
on these counts, whatever the size of the corpus, and applies a filling to
as many sequences as the counts allow at once.  Spark then deals the
pieces to the places that the plan has for their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged, with_position
from leadsmith.llm.tokens import encoded_batches

CAPACITY = 4096
#: Token that closes each document.
END_ID = 1


@dataclass(frozen=True)
class Filling:
    """``times`` sequences that each hold pieces of these lengths, the longest first."""

    times: int
    lengths: tuple[int, ...]


def dominated(way: tuple[int, ...], free: int, lengths: np.ndarray, counts: dict[int, int]) -> bool:
    """Whether a piece that is left over could take the place of a shorter one in ``way``, which leaves ``free``."""
    for x in set(way):
        longer = lengths[np.searchsorted(lengths, x, side="right"):np.searchsorted(lengths, x + free, side="right")]
        if any(way.count(y) < counts[y] for y in longer.tolist()):
            return True
    return False


def completions(counts: dict[int, int], room: int, keep: int, steps: int) -> list[tuple[int, ...]]:
    """Up to ``keep`` undominated ways to fill ``room``, the least waste first.

    A way is dominated if a left-over piece could still be added or could
    take the place of a shorter one.  Trying lengths in falling order finds
    undominated ways first; the search ends with a perfect one or after
    ``steps``.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    ways: dict[tuple[int, ...], int] = {}
    stack, left = [((), room)], steps
    while stack and left:
        chosen, free = stack.pop()
        left -= 1
        most = min(free, chosen[-1]) if chosen else free
        upto = int(np.searchsorted(lengths, most, side="right"))
        fitting = [int(x) for x in lengths[max(0, upto - keep):upto] if chosen.count(int(x)) < counts[int(x)]]
        if not fitting:
            ways[chosen] = free
            if not free:
                break
        stack.extend(((*chosen, x), free - x) for x in fitting)
    best = [w for w in ways if not dominated(w, ways[w], lengths, counts)]
    return sorted(best or ways, key=lambda w: (ways[w], len(w)))[:keep]


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Longest pieces first, each sequence filled with the longest pieces that still fit."""
    counts, plan = dict(counts), []
    while counts:
        free, chosen = capacity, []
        lengths = sorted(counts, reverse=True)
        for x in lengths:
            n = min(counts[x], free // x)
            chosen += [x] * n
            free -= n * x
        plan.append(_take(counts, tuple(chosen)))
    return plan


def _take(counts: dict[int, int], chosen: tuple[int, ...]) -> Filling:
    """Use a filling as often as the counts allow, and lower them."""
    need = {x: chosen.count(x) for x in set(chosen)}
    times = min(counts[x] // n for x, n in need.items())
    for x, n in need.items():
        counts[x] -= times * n
        if not counts[x]:
            del counts[x]
    return Filling(times, chosen)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, keep: int = 4, branches: int = 20_000) -> list[Filling]:
    """Fillings that use every piece once; ``counts`` has the pieces of each length.

    The result is optimal when it needs no more sequences than the tokens
    do; otherwise it is the best one that ``branches`` steps found.
    """
    counts = {x: n for x, n in counts.items() if n}
    total = sum(x * n for x, n in counts.items())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    used = sum(f.times for f in best)
    stack: list[tuple[dict[int, int], tuple, int, int]] = [(counts, (), 0, 0)]
    while stack and used > least and branches:
        open_counts, chain, sequences, waste = stack.pop()
        branches -= 1
        if not open_counts:
            if sequences < used:
                used, best = sequences, []
                while chain:
                    best.append(chain[1])
                    chain = chain[0]
            continue
        if waste > (used - 1) * capacity - total:
            continue
        longest = max(open_counts)
        rest = dict(open_counts)
        rest[longest] -= 1
        rest = {x: n for x, n in rest.items() if n}
        for way in reversed(completions(rest, capacity - longest, keep, steps=200)):
            after = dict(open_counts)
            filling = _take(after, (longest, *way))
            lost = filling.times * (capacity - longest - sum(way))
            stack.append((after, (chain, filling), sequences + filling.times, waste + lost))
    return best


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of the pieces that documents are cut into."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, first in encoded_batches(batches, shared.value):
            rows: list[tuple[int, int, int, int, int]] = []
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((i, k, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    A null or empty text is one piece of the closing token alone.  Repeated
    rows are packed as often as they occur.  Columns other than ``doc_id``
    and ``text`` are not read.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer_json, capacity), "pieces", narrow=True)
    # At most one row for each length up to the capacity.
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    before, seen = {}, 0
    for length in sorted(counts):
        before[length], seen = seen, seen + counts[length]
    places, sequence, dealt = [], 0, dict(before)
    for filling in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(filling.lengths), reverse=True):
            each = filling.lengths.count(length)
            places.append((length, dealt[length], dealt[length] + each * filling.times, each, sequence, offset))
            dealt[length] += each * filling.times
            offset += each * length
        sequence += filling.times
    # A few places for each length; the number does not grow with the corpus.
    table = spark.createDataFrame(places, "_length long, _from long, _to long, _each long, _sequence long, _offset long")
    placed = with_position(pieces, ["length", "doc_id", "piece"], "_place")
    nth = F.col("_place") - F.col("_from")
    return placed.join(
        F.broadcast(table),
        (F.col("length") == F.col("_length")) & (F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to")),
    ).select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )
