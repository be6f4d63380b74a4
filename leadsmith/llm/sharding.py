"""Sharding a corpus into parts of near equal bytes by a histogram sort.

Documents are ordered by a key made of a hash of the text and a hash of
the document's id, so equal texts are neighbours.  Splitters are
found by counting: each step counts the exact bytes below evenly spaced
probes, then probes more finely around the targets that no probe met.
Only then are the rows moved, once, to where the splitters send them.

Equal texts share a shard.  Texts that take a notable part of a shard, alone
or together with their copies, could push a splitter far from its target.
They are few, so they are dealt out first, and the splitters fill up the rest
of each shard.  Only copies larger than a whole shard are split.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged

KEY_BITS = 63
#: Bits of the key that tell documents of one text apart.
ID_BITS = 23
#: Rows of a shard that one task sorts, about.
TASK_ROWS = 5_000_000
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: log2 of the probes that each later step puts between two neighbouring ones.
STEP_BITS = 8


@dataclass(frozen=True)
class Plan:
    """Where documents go: ``keys[i]`` is the least key of shard ``i + 1``, but for the texts in ``dealt``.

    ``dealt`` has a row ``text_key, dealt`` for each text with a shard of its own choice.
    """

    keys: list[int]
    dealt: DataFrame


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus those of its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shard_key(text: Column, doc_id: Column) -> Column:
    """40 bits of the text's hash, then 23 of the id's; 0 to 2**63 - 1."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 24), ID_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(doc_id), 41))


def find_splitters(keyed: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """For each target the key below which rows with ``key`` and ``size`` have so many bytes.

    Every splitter is within ``tolerance`` bytes of its target.  Where one row,
    or rows with one key, span that range, it is the nearest possible one.  The
    driver gets at most ``2**STEP_BITS`` counts for each open splitter and step.
    """
    shift = KEY_BITS - max(STEP_BITS, (16 * len(targets) + 16).bit_length())
    cells = {0: 0}  # open ranges by their number, and the bytes below them
    width, found = KEY_BITS, {}
    while cells and targets:
        here = keyed if width == KEY_BITS else keyed.where(F.shiftright("key", width).isin(list(cells)))
        counts: dict[int, list] = {c: [] for c in cells}
        for r in here.groupBy(F.shiftright("key", shift).alias("probe")).agg(F.sum("size")).collect():
            counts[r[0] >> (width - shift)].append(tuple(r))
        below, opened = {}, {}
        for cell, size in cells.items():
            edges = [(size, cell << width)]
            for probe, more in sorted(counts[cell]):
                # An edge lies on each side of a filled range, so empty ranges cost nothing.
                edges[-1] = (size, probe << shift)
                size += more
                edges.append((size, (probe + 1) << shift))
            below[cell] = edges
        for i, target in enumerate(targets):
            edges = next((e for e in below.values() if e[0][0] <= target <= e[-1][0]), None)
            if i in found or edges is None:
                continue
            best = min(edges, key=lambda e: abs(e[0] - target))
            if abs(best[0] - target) <= tolerance or shift == 0:
                found[i] = best[1]
            else:
                low = max(e for e in edges if e[0] <= target)
                opened[low[1] >> shift] = low[0]
        cells, width, shift = opened, shift, max(0, shift - STEP_BITS)
    return [found[i] for i in range(len(targets))]


def plan_shards(keyed: DataFrame, shards: int, tolerance: float = 0.01) -> Plan:
    """How to deal rows with ``key`` and ``size`` to shards whose sizes differ by about ``tolerance`` of their mean.

    Texts of more than half the tolerance are dealt to the emptiest shard,
    the largest first; there are at most ``2 * shards / tolerance`` of them.
    """
    text = F.shiftright("key", ID_BITS)
    total = keyed.agg(F.sum("size")).first()[0] or 0
    mean, kind = total / shards, "text_key long, dealt int"
    large = keyed.groupBy(text.alias("text_key")).agg(F.sum("size").alias("size")).where(
        (F.col("size") > tolerance / 2 * mean) & (F.col("size") <= mean)).orderBy(F.desc("size"), "text_key").collect()
    filled, dealt = [(0, i) for i in range(shards)], []
    for row in large:
        size, shard = heapq.heappop(filled)
        dealt.append((row["text_key"], shard))
        heapq.heappush(filled, (size + row["size"], shard))
    filled = sorted(filled)
    # Up to which size all shards can be filled with the rest.
    rest = total - sum(size for size, _ in filled)
    level = next(x for n in range(shards, 0, -1) for x in [(rest + sum(size for size, _ in filled[:n])) / n] if x >= filled[n - 1][0])
    room = {shard: max(0.0, level - size) for size, shard in filled}
    table = keyed.sparkSession.createDataFrame(dealt, kind)
    others = keyed.join(F.broadcast(table), text == F.col("text_key"), "left_anti") if dealt else keyed
    return Plan(find_splitters(others, list(accumulate(room[i] for i in range(shards - 1))), tolerance / 2 * mean), table)


def with_shard(keyed: DataFrame, plan: Plan) -> DataFrame:
    """Add each row's ``shard`` by its ``key``; the texts dealt alone are few enough for every task."""
    return keyed.join(F.broadcast(plan.dealt), F.shiftright("key", ID_BITS) == F.col("text_key"), "left").withColumn(
        "shard", F.coalesce("dealt", shard_of(F.col("key"), plan.keys))).drop("text_key", "dealt")


def shard_of(key: Column, splitters: list[int]) -> Column:
    """The shard of a key: how many splitters lie at or below it."""
    if not splitters:
        return F.lit(0)
    return F.size(F.filter(F.array(*(F.lit(k).cast("long") for k in splitters)), lambda k: k <= key))


def shard_rows(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of each document; slots count from 0 in each shard.

    A null text counts as empty.  Equal texts share a shard unless they are larger than one.
    """
    text, doc_id = F.col("text"), F.col("doc_id")
    keyed = staged(docs.select(
        "doc_id", text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        shard_key(F.coalesce(text, F.lit("")), doc_id).alias("key"),
    ), "shards", narrow=True)
    # A large shard is sorted in several parts, which follow each other.
    parts = -(-keyed.count() // (shards * TASK_ROWS))
    placed = with_shard(keyed, plan_shards(keyed, shards)).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(max(parts, 1))))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id"))
    return placed.withColumn("nth", nth).join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, files: int = 1) -> None:
    """Write the documents into one folder ``shard=<n>`` for each shard, of ``files`` files each.

    A column ``shard`` that they already have is replaced.
    """
    docs = docs.drop("shard")
    text = F.coalesce(F.col("text"), F.lit(""))
    key = shard_key(text, F.col("doc_id")).alias("key")
    plan = plan_shards(staged(docs.select(key, text_size(text).alias("size")), "shards", narrow=True), shards)
    # The documents' own columns travel as one, so that none is taken for the key or the shard.
    packed = with_shard(docs.select(F.struct(*docs.columns).alias("row"), key), plan)
    part = F.pmod(F.xxhash64("row.doc_id"), F.lit(files))
    packed.repartition(shards * files, "shard", part).select("row.*", F.col("shard").alias("shard")).write.partitionBy("shard").parquet(path)
