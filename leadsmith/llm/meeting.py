"""Finding out which 64-bit keys of some documents other documents have too.

Documents are dealt to groups of bounded text size.  A group asks about
each of its distinct keys once, however many of its documents have it, so
a key that occurs everywhere arrives once for each group.  The keys are
sorted out by their upper bits and travel packed, many to a row; the
answers go back to the groups, which still have the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.memory import tidy
from leadsmith.llm.words import slices, text_column

GROUP_BYTES = 4 << 20
GROUP = "_group"
ASKS = "part int, asking int, keys binary, firsts binary"
ANSWERS = "asked int, at int, found binary"


def grouped(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """The documents with their group's number, and into how many parts to sort keys.

    Each group holds a few MB of text; there are enough of them for every
    task of a shuffle to get some.  A part has the keys of about four groups,
    so that few and large rows travel between groups and parts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(-(-size // GROUP_BYTES), 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return docs.withColumn(GROUP, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")), -(-groups // 4)


def parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def asks(group: int, parts: int, keys: np.ndarray, firsts: np.ndarray | None = None) -> pa.Table:
    """Questions about sorted distinct keys.

    Without ``firsts`` the lower half of a key stands for it: with its part
    that tells nearly all keys apart, which is enough to find candidates.
    """
    cuts = np.searchsorted(parts_of(keys, parts), np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    sent = keys.astype(np.uint32) if firsts is None else keys
    spans = [(int(cuts[p]), int(cuts[p + 1])) for p in used]
    return pa.table({
        "part": pa.array(used, pa.int32()), "asking": pa.array([group] * len(used), pa.int32()),
        "keys": pa.array([sent[a:b].tobytes() for a, b in spans], pa.binary()),
        "firsts": pa.array([b"" if firsts is None else firsts[a:b].tobytes() for a, b in spans], pa.binary()),
    })


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    rows = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate(rows) if rows else np.zeros(0, kind)), np.array([len(r) for r in rows], np.int64)


def _answer(table: pa.Table) -> pa.Table:
    """For each asking group the keys that another group has, or has for a smaller ``first``."""
    exact = any(len(x.as_buffer()) for x in table["firsts"])
    keys, counts = _joined(table["keys"], np.uint64 if exact else np.uint32)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    held = np.diff(np.append(starts, len(keys)))
    found = np.zeros(len(keys), bool)
    if exact:
        firsts, _ = _joined(table["firsts"], np.int64)
        found[order] = np.repeat(np.minimum.reduceat(firsts[order], starts), held) < firsts[order]
    else:
        found[order] = np.repeat(held > 1, held)
    ends = np.cumsum(counts)
    found_keys = [keys[a:b][found[a:b]] for a, b in zip(ends - counts, ends)]
    rows = [i for i, k in enumerate(found_keys) if len(k)]
    return pa.table({
        "asked": table["asking"].take(rows).combine_chunks() if rows else pa.array([], pa.int32()),
        "at": table["part"].take(rows).combine_chunks() if rows else pa.array([], pa.int32()),
        "found": pa.array([found_keys[i].tobytes() for i in rows], pa.binary()),
    })


def answers(questions: DataFrame) -> DataFrame:
    return questions.groupBy("part").applyInArrow(tidy(_answer), ANSWERS)


def candidates(answer: pa.Table) -> np.ndarray:
    """Sorted stand-ins of the keys found without ``firsts``; see :func:`stand_in`."""
    rows = [(np.uint64(part) << np.uint64(32)) | np.frombuffer(found.as_buffer(), np.uint32).astype(np.uint64)
            for part, found in zip(answer["at"].to_pylist(), answer["found"])] if len(answer) else []
    return np.sort(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)


def stand_in(keys: np.ndarray, parts: int) -> np.ndarray:
    return (parts_of(keys, parts) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def found_keys(answer: pa.Table) -> np.ndarray:
    """Sorted keys found with ``firsts``."""
    return np.sort(_joined(answer["found"], np.uint64)[0]) if len(answer) else np.zeros(0, np.uint64)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def text_slices(table: pa.Table) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a group with their texts, each of about 256 KB."""
    texts = text_column(table["text"])
    size = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
    for a, b in slices(size):
        yield a, b, texts.slice(a, b - a)
