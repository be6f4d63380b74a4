"""Groups of documents whose sets of word sequences are nearly equal.

Two sets of sizes a and b with a Jaccard similarity of p percent or more
differ in at most (a + b)(100 - p)/(100 + p) elements.  Each element is
XORed by its hash into one block of a sketch, so elements that two sets
share cancel out, and sketches differ in no more blocks than the sets do in
elements.  With more blocks than that, some are equal: documents of like
size that agree on no block can't be alike.  Those that do are linked by
comparing the sets themselves.

Large groups of near copies agree on the same blocks.  Each document is
therefore first compared with one other, and only blocks that still join
different groups are looked at pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm import meeting
from leadsmith.llm.components import components
from leadsmith.llm.memory import tidy
from leadsmith.llm.staging import staged
from leadsmith.llm.words import Words, mix

#: Longs of the short parity sketch that pairs are screened with.
SCREEN = 16
FOUND = ("doc_id long, n_shingles long, same_as long, keys array<long>, screen array<long>, members array<long>")


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct sequences of ``length`` words, A-Z in lower case.

    A text with fewer words has all of them as its one sequence.
    """
    words = Words(texts, lower=True)
    hashes, sets = words.sequences(length), []
    for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if j - i >= length:
            sets.append(np.unique(hashes[i:j - length + 1]))
        elif j > i:
            own = np.uint64(j - i)
            for h in words.hash[i:j]:
                own = mix(np.array([own ^ h]))[0]
            sets.append(np.array([own], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def size_bands(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Largest set size of each band; sets that can be alike are in one band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < most:
        tops.append(max(tops[-1] + 1, int(tops[-1] * max(1.5, 100 / percent))))
    return np.array(tops)


def block_keys(members: np.ndarray, percent: int, bands: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Keys of a set's sketch blocks in parts; with each set that is alike, it shares as many keys of a part as is said there.

    The number of blocks depends on the band of the larger set, so a set near
    the top of its band has keys for the next band as well.
    """
    n, keys = len(members), []
    own = int(np.searchsorted(bands, n))
    for band in (own, own + 1):
        if band > own and n * 100 < percent * (int(bands[own]) + 1):
            continue
        differ = 2 * int(bands[band]) * (100 - percent) // (100 + percent)
        blocks = differ + 1 + max(2, differ // 4)
        block = ((members >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        cuts = np.searchsorted(block, np.arange(blocks + 1))
        parity = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mix(members))])
        values = parity[cuts[1:]] ^ parity[cuts[:-1]]
        # Alike sets agree on at least this many blocks; with fewer empty ones, also on one that isn't.
        used = np.diff(cuts) > 0
        need = blocks - differ - (blocks - int(used.sum()))
        parts = [(used, need)]
        if need < 1:
            # One used block may be all that is shared with a set that has fewer empty ones; if none is, the empty ones are.
            parts = [(used, 1), (~used, blocks - differ)]
        for chosen, need in parts:
            place = np.flatnonzero(chosen)
            keys.append((mix(values[place] ^ mix(place.astype(np.uint64) + (np.uint64(band) << np.uint64(40)))), need))
    return keys


def _all_keys(bands: list[tuple[np.ndarray, int]]) -> np.ndarray:
    return np.concatenate([keys for keys, _ in bands] or [np.zeros(0, np.uint64)])


def _screen(members: np.ndarray) -> np.ndarray:
    """One bit for each of 1,024 hash values: whether an odd number of elements have it."""
    odd = np.bincount((members & np.uint64(64 * SCREEN - 1)).astype(np.int64), minlength=64 * SCREEN) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _group_sets(table: pa.Table, length: int) -> tuple[np.ndarray, list[int], np.ndarray, dict[int, np.ndarray]]:
    """Ids and set sizes of a group, the row of least id with the same set, and the distinct sets by that row."""
    ids = table["doc_id"].combine_chunks().cast(pa.int64())
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
    sizes, same, first, sets = [0] * len(table), np.arange(len(table)), {}, {}
    for a, _, texts in meeting.text_slices(table):
        for row, members in enumerate(shingle_sets(texts, length), a):
            sizes[row] = len(members)
            if len(members) and known[row]:
                own = first.setdefault(members.tobytes() if len(members) < 3 else
                                       (len(members), int(members.sum()), int(np.bitwise_xor.reduce(mix(members)))), row)
                same[row] = own
                if own == row:
                    sets[row] = members
    # Rows come in any order; of those with one set the last to be written here has the least id.
    falling, least = np.argsort(ids, kind="stable")[::-1], np.arange(len(table))
    least[same[falling]] = falling
    return ids, sizes, least[same], {int(least[row]): members for row, members in sets.items()}


def find_shared(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """One row per document; documents that share enough sketch blocks with others have them in ``keys``.

    Of the documents of a group with equal sets only the one with the least id
    has keys, and the others name it in ``same_as``.
    """
    bands = size_bands(percent)
    texts, parts = meeting.grouped(docs.select("doc_id", "text"))

    def ask(table: pa.Table) -> pa.Table:
        sets = _group_sets(table, length)[3]
        keys = [k for s in sets.values() for k in block_keys(s, percent, bands)]
        return meeting.asks(table[meeting.GROUP][0].as_py(), parts, np.unique(_all_keys(keys)))

    def tell(table: pa.Table, answer: pa.Table) -> pa.Table:
        ids, sizes, same, sets = _group_sets(table, length) if len(table) else (np.zeros(0, np.int64), [], np.zeros(0, int), {})
        elsewhere = meeting.candidates(answer)
        own = {row: block_keys(s, percent, bands) for row, s in sets.items()}
        distinct, held = np.unique(_all_keys([k for keys in own.values() for k in keys]), return_counts=True)
        here, shared = distinct[held > 1], {}
        for row, by_band in own.items():
            found = [(k[meeting.among(k, here) | meeting.among(meeting.stand_in(k, parts), elsewhere)], need) for k, need in by_band]
            # Of n shared keys in one order, alike sets have a common one among the first n - need + 1.
            enough = [np.sort(k)[:len(k) - need + 1] for k, need in found if len(k) >= need]
            if enough:
                shared[row] = np.concatenate(enough).view(np.int64)
        rows = range(len(ids))
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()) if len(ids) else pa.array([], pa.int64()),
            "n_shingles": pa.array(sizes, pa.int64()), "same_as": pa.array(ids[same], pa.int64()),
            "keys": pa.array([shared.get(r) for r in rows], pa.list_(pa.int64())),
            "screen": pa.array([_screen(sets[r]) if r in shared else None for r in rows], pa.list_(pa.int64())),
            "members": pa.array([sets[r].view(np.int64) if r in shared else None for r in rows], pa.list_(pa.int64())),
        })

    by_group = texts.groupBy(meeting.GROUP)
    shared = meeting.answers(by_group.applyInArrow(tidy(ask), meeting.ASKS))
    return by_group.cogroup(shared.groupBy("asked")).applyInArrow(tidy(tell), FOUND)


def _alike(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are alike."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("members").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(
        _alike(common, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _distinct_blocks(held: DataFrame) -> DataFrame:
    """One key for each set of documents that hold the same ``blocks`` keys, without keys of one document.

    Two long near copies share hundreds of blocks, all of which name the same pair.
    """
    holders = held.groupBy("key").agg(
        F.count("*").alias("docs"), F.bit_xor(F.xxhash64("doc_id")).alias("h"), F.sum(F.hash("doc_id").cast("long")).alias("g"))
    return holders.where("docs > 1").groupBy("docs", "h", "g").agg(
        F.min("key").alias("key"), F.count("*").alias("blocks")).select("key", "blocks")


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked when their sets of ``length``-word sequences have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest id that links lead to.  A text without words is linked with
    nothing.  Rows without an id get no component.
    """
    found = staged(find_shared(docs, length, percent), "near-copies")
    sets = found.where("keys is not null")
    # Equal sets from different groups have equal blocks; one of them speaks for all.
    same = ["n_shingles", "h", "g"]
    hashed = sets.select("doc_id", "n_shingles", F.xxhash64("members").alias("h"), F.hash("members").alias("g"))
    alias = staged(hashed.join(hashed.groupBy(*same).agg(F.min("doc_id").alias("b")), same).select(
        F.col("doc_id").alias("a"), "b"), "near-copies", narrow=True)
    held = sets.join(alias.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", F.explode("keys").alias("key"))
    blocks = staged(held.join(_distinct_blocks(held), "key"), "near-copies", narrow=True)
    # First each document with one of another group: of its blocks' least or greatest ones the most common.
    links = staged(alias.where("a <> b"), "near-copies", narrow=True)
    for choose in (F.min, F.max, None):
        joined = components(links).withColumnRenamed("node", "doc_id")
        placed = blocks.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        if choose is None:
            break
        pivots = placed.groupBy("key").agg(
            choose(F.struct("component", "doc_id")).alias("p"), F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high").select("key", F.col("p.component").alias("other"), F.col("p.doc_id").alias("b"))
        pairs = placed.join(pivots, "key").where("component <> other").groupBy("doc_id", "b").agg(F.sum("blocks").alias("common")).groupBy("doc_id").agg(
            F.max(F.struct("common", "b")).alias("best")).select(F.col("doc_id").alias("a"), F.col("best.b").alias("b"))
        links = staged(links.unionByName(_links(pairs, sets, percent)), "near-copies", narrow=True)
    # Then whatever still shares a block with another group.
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = staged(placed.join(mixed, "key", "left_semi").join(sets.select("doc_id", "screen"), "doc_id"), "near-copies", narrow=True)
    a, b = left.alias("a"), left.alias("b")
    differ = sum((F.bit_count(F.col("a.screen")[i].bitwiseXOR(F.col("b.screen")[i])) for i in range(SCREEN)), F.lit(0))
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                  & (F.col("a.component") != F.col("b.component"))
                  & _alike(F.least("a.n_shingles", "b.n_shingles"), F.col("a.n_shingles"), F.col("b.n_shingles"), percent)
                  & (differ * (100 + percent) <= sizes * (100 - percent)))
    rest = rest.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    more = staged(_links(rest, sets, percent), "near-copies", narrow=True)
    joined = components(links.unionByName(more)).withColumnRenamed("node", "same_as")
    return found.select("doc_id", "n_shingles", "same_as").join(joined, "same_as", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same_as")).alias("component_id"))
