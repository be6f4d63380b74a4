"""Removing passages that repeat across documents.

A passage counts as repeated where a window of words of it also starts in
a document with a smaller id.  Comparing all windows would move more data
than the texts hold, so they are first compared by a sketch of their inside,
made by recompression: runs of one word and then, in rounds, neighbouring
symbols become one symbol, named by a hash of its parts.  Which neighbours
join depends on their names alone, so equal passages get the same symbols
except near their ends.  Every window is represented by the first symbol
of the highest round that its own words settle.  Only windows whose symbol
other documents have too are then compared in full.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from leadsmith.llm import meeting
from leadsmith.llm.memory import tidy
from leadsmith.llm.staging import unused
from leadsmith.llm.words import Words, mix

WINDOW = 13
ROUNDS = 3
_FAR = np.int64(1) << np.int64(60)


class Symbols:
    """The symbols of a round, in text order.

    The words ``low:high`` settle that a symbol is there.  Where that takes a
    word beyond an end of the text, the range reaches far beyond it.
    """

    def __init__(self, name: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.name, self.doc, self.low, self.high = name, doc, low, high

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """``low`` of the symbol before and ``high`` of the one after, far off at the ends of a text."""
        same = self.doc[1:] == self.doc[:-1]
        before = np.concatenate([[-_FAR], np.where(same, self.low[:-1], -_FAR)])
        after = np.concatenate([np.where(same, self.high[1:], _FAR), [_FAR]])
        return before, after

    def runs(self) -> Symbols:
        """Join equal neighbours; a run ends where its neighbours differ, so they settle it."""
        before, after = self._neighbours()
        new = np.concatenate([[True], (self.name[1:] != self.name[:-1]) | (self.doc[1:] != self.doc[:-1])])
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, len(new)))
        name = np.where(count > 1, mix(self.name[start] + count.astype(np.uint64)), self.name[start])
        return Symbols(name, self.doc[start], before[start], after[start + count - 1])

    def pairs(self, salt: int) -> tuple[Symbols, np.ndarray]:
        """Join each left symbol with a right one after it; also says which symbols are such pairs.

        A hash of its name makes a symbol a left or a right one.
        """
        right = mix(self.name + np.uint64(salt)) >> np.uint64(63) == 1
        joins = np.zeros(len(right), bool)
        joins[:-1] = ~right[:-1] & right[1:] & (self.doc[1:] == self.doc[:-1])
        joined = np.concatenate([[False], joins[:-1]])
        before, after = self._neighbours()
        low = np.where(right, np.minimum(before, self.low), self.low)
        high = np.where(right, self.high, np.maximum(after, self.high))
        name, low[joins] = self.name.copy(), self.low[joins]
        second = np.flatnonzero(joined)
        high[joins] = self.high[second]
        name[joins] = mix(self.name[joins] * np.uint64(0xA0761D6478BD642F) + self.name[second])
        keep = ~joined
        return Symbols(name[keep], self.doc[keep], low[keep], high[keep]), joins[keep]


def window_symbols(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the texts: its first word, text, hash, and the symbol that represents it.

    Windows with the same words have the same symbol.  One whose words settle
    no symbol of the last two rounds is represented by its own hash.
    """
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(words)), counts)
    place = np.arange(len(words.hash))
    whole = words.sequences(window)
    start = np.flatnonzero(place + window <= np.repeat(words.first[1:], counts))
    symbol = whole[start]
    if not len(start):
        return start, doc[start], symbol, symbol
    symbols = Symbols(words.hash, doc, place, place + 1).runs()
    for step in range(1, ROUNDS + 1):
        symbols, made = symbols.pairs(step)
        within = made & (symbols.low >= 0) & (symbols.high < _FAR)
        if step < ROUNDS - 1 or not within.any():
            continue
        low, high, name = symbols.low[within], symbols.high[within], symbols.name[within]
        # Both ends rise from symbol to symbol: if the first one from a word on reaches too far, so do all others.
        first = np.minimum(np.searchsorted(low, start), len(low) - 1)
        settled = (low[first] >= start) & (high[first] <= start + window)
        symbol = np.where(settled, name[first], symbol)
    return start, doc[start], whole[start], symbol


def _first_docs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the smallest id of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.minimum.reduceat(ids, starts) if len(keys) else ids


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; null ones come last."""
    return table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(int(_FAR)).to_numpy(zero_copy_only=False)


def _kept(text: bytes, starts: list[int], removed: np.ndarray, keep_spaces: bool) -> bytes:
    """A text without its removed words, the others with the white space after them or joined by one space."""
    if not keep_spaces:
        words = text.split()
        return b" ".join(compress(words, ~removed) if removed.any() else words)
    if not removed.any():
        return text
    return b"".join(text[i:j] for i, j in compress(zip(starts, [*starts[1:], len(text)]), ~removed))


def without_repeats(docs: DataFrame, window: int = WINDOW, keep_spaces: bool = False) -> DataFrame:
    """The documents with repeated words gone from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``; windows are those of the input.  The remaining words are
    joined by one space or, with ``keep_spaces``, keep their white space, and
    texts without repeats stay as they are.  A null text is like an empty one; texts shorter
    than a window keep all words, and so do repeated rows with one id.
    """
    # An input column that is named like the groups goes by another name until the end.
    aside = unused(docs, meeting.GROUP)
    given = docs.drop("n_words", "n_removed").withColumnRenamed(meeting.GROUP, aside)
    texts, parts = meeting.grouped(given)
    columns = to_arrow_schema(given.schema)

    def ask_symbols(table: pa.Table) -> pa.Table:
        found = [np.unique(window_symbols(Words(t), window)[3]) for _, _, t in meeting.text_slices(table)]
        return meeting.asks(table[meeting.GROUP][0].as_py(), parts, np.unique(np.concatenate(found)))

    def ask_windows(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return meeting.asks(0, parts, np.zeros(0, np.uint64))
        shared, ids, keys, firsts = meeting.candidates(answer), _ids(table), [], []
        for a, b, t in meeting.text_slices(table):
            _, doc, whole, symbol = window_symbols(Words(t), window)
            asked = meeting.among(meeting.stand_in(symbol, parts), shared)
            keys.append(whole[asked])
            firsts.append(ids[a:b][doc[asked]])
        return meeting.asks(table[meeting.GROUP][0].as_py(), parts, *_first_docs(np.concatenate(keys), np.concatenate(firsts)))

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        elsewhere, ids = meeting.found_keys(answer), _ids(table)
        found = []
        for a, b, t in meeting.text_slices(table):
            words = Words(t)
            whole = words.sequences(window)
            counts = np.diff(words.first)
            start = np.flatnonzero(np.arange(len(whole)) + window <= np.repeat(words.first[1:], counts))
            found.append((words, t, words.first, start, whole[start], np.repeat(ids[a:b], counts)[start]))
        keys, firsts = _first_docs(*(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (4, 5)))
        kept, n_words, n_removed = [], [], []
        for words, t, first, start, whole, own in found:
            again = start[(firsts[np.searchsorted(keys, whole)] < own) | meeting.among(whole, elsewhere)] if len(whole) else start
            change = np.zeros(first[-1] + window + 1, np.int32)
            np.add.at(change, again, 1)
            np.add.at(change, again + window, -1)
            gone = np.cumsum(change)[:first[-1]] > 0
            for row, (text, i, j) in enumerate(zip(t, first[:-1].tolist(), first[1:].tolist())):
                starts = (words.start[i:j] - words.offsets[row]).tolist() if keep_spaces else []
                kept.append(_kept(text.as_buffer().to_pybytes(), starts, gone[i:j], keep_spaces).decode())
                n_words.append(j - i)
                n_removed.append(int(gone[i:j].sum()))
        out = {f.name: table[f.name] if len(table) else pa.array([], f.type) for f in columns}
        return pa.table(out | {"text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64())})

    by_group = texts.groupBy(meeting.GROUP)
    symbols = meeting.answers(by_group.applyInArrow(tidy(ask_symbols), meeting.ASKS))
    windows = meeting.answers(by_group.cogroup(symbols.groupBy("asked")).applyInArrow(tidy(ask_windows), meeting.ASKS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema) + ", n_words long, n_removed long"
    return by_group.cogroup(windows.groupBy("asked")).applyInArrow(tidy(remove), schema).withColumnRenamed(aside, meeting.GROUP)

