"""Token ids of whole texts, and exact token counts for every context limit."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.memory import return_memory
from leadsmith.llm.words import Words, slices, text_column

#: Words that an encoder remembers before it starts anew.
REMEMBERED = 300_000
#: A word's Latin letters that need no Unicode normalisation, and what follows them.
_WORD = re.compile("([a-z\u00df-\u00f6\u00f8-\u017f]*)([^ ]*) ")
_PUNCTUATION = re.compile("[.,;:!?]+")
#: Bytes of text that are encoded at once.
SLICE = 1 << 20
#: Lengths that one task of the suffix sums takes.
LENGTH_BLOCK = 1 << 16


class Encoder:
    """Encodes texts with a lower-casing byte-level tokenizer that never joins words over white space.

    Each distinct word is encoded once and remembered by its hash; a text's
    ids are those of its words in a row.  Plain words go straight to the
    tokenizer's model, which saves most of the time; all others take the
    whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, dtype="<u4")
        self.parts: dict[str, tuple[int, ...]] = {"": ()}

    def _encode_words(self, text: str) -> Iterator[tuple[int, ...]]:
        """The ids of each word of a text in which every word ends with one space."""
        parts, words = self.parts, text.split(" ")
        for word, (core, tail) in enumerate(_WORD.findall(text.lower())):
            ids, end = parts.get(core), parts.get(tail)
            if end is None:
                if not core or not _PUNCTUATION.fullmatch(tail):
                    yield tuple(self.tokenizer.encode(words[word], add_special_tokens=False).ids)
                    continue
                end = parts[tail] = tuple(self.tokenizer.encode(tail, add_special_tokens=False).ids)
            if ids is None:
                letters = core if core.isascii() else self.byte_level.pre_tokenize_str(core)[0][0]
                ids = parts[core] = tuple([t.id for t in self.model.tokenize(letters)])
            yield ids + end if end else ids

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode the words at ``at``, which have the given new hashes."""
        size = words.end[at] - words.start[at] + 1
        ends = np.cumsum(size)
        spaced = words.data[np.minimum(np.repeat(words.start[at] - ends + size, size) + np.arange(ends[-1]), len(words.data) - 1)]
        spaced[ends - 1] = ord(" ")
        encoded = list(self._encode_words(spaced.tobytes().decode()))
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), "<u4", int(count.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.begin, self.count = np.concatenate([self.begin, begin])[order], np.concatenate([self.count, count])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more entry than texts)."""
        words = Words(texts)
        hashes, at, word = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.known, hashes)
        new = place == len(self.known)
        new[~new] = self.known[place[~new]] != hashes[~new]
        if new.any():
            self._learn(words, hashes[new], at[new])
            place = np.searchsorted(self.known, hashes)
        begin, count = self.begin[place][word], self.count[place][word]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[words.first]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python process, kept for later tasks."""
    return Encoder(tokenizer_json)


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the ids of their column ``text``."""
    encoder = _encoder(tokenizer_json)
    for batch in batches:
        texts = text_column(batch.column("text"))
        size = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
        for a, b in slices(size, SLICE):
            yield (batch.slice(a, b - a), *encoder.encode(texts.slice(a, b - a)))
    encoder.forget()
    return_memory()


def token_lengths(docs: DataFrame, tokenizer_json: str, ends: int = 0) -> DataFrame:
    """``n_tokens`` of every document's whole text, with ``ends`` more for closing tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, first in encoded_batches(batches, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(first) + ends)], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``n_tokens, docs``: how many documents have each encoded length."""
    return token_lengths(docs, tokenizer_json).groupBy("n_tokens").agg(F.count("*").alias("docs"))


def length_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit does to a corpus, from its length histogram.

    One row for each length that occurs, taken as a limit: ``docs`` of
    exactly that length, ``docs_longer``, ``share_within`` (documents that
    fit, 0 to 1: the quantile that the length is), ``tokens_kept`` when
    longer documents are cut there, and ``tokens_cut``.  For a limit between
    two rows, the row below gives ``tokens_kept`` plus ``docs_longer`` for
    each token more.  An empty table gives no rows.
    """
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / LENGTH_BLOCK))
    tokens = F.col("n_tokens") * F.col("docs")
    blocks = histogram.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each 65,536 lengths: a few rows even for the longest documents.
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.join(blocks, "block").select(
        "n_tokens", "docs",
        (F.coalesce(F.sum("docs").over(longer), F.lit(0)) + F.col("d_later")).alias("docs_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("t_later")).alias("tokens_longer"),
        "d_all", "t_all",
    ).select(
        "n_tokens", "docs", "docs_longer",
        (1 - F.col("docs_longer") / F.col("d_all")).alias("share_within"),
        (F.col("t_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
        (F.col("tokens_longer") - F.col("n_tokens") * F.col("docs_longer")).alias("tokens_cut"),
    )


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job is started and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


