"""Language identification with a string kernel.

Two texts are alike when they share many of the short character sequences
(one to three bytes of lower-case UTF-8) that occur in them, however often:
the blended-spectrum presence kernel.  A bounded sample of labelled texts
trains one kernel ridge regression for each language against the rest.
Kernel values are only ever taken against a few of these texts, the
landmarks (Nyström's method), so scoring a batch of texts is two matrix
products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.memory import return_memory
from leadsmith.llm.staging import unused
from leadsmith.llm.words import text_column

LONGEST = 3
#: Sequences are told apart by this many bits of their hash.
BITS = 14
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 256
RIDGE = 0.1
ROWS = 256
UNKNOWN = "und"

# ASCII letters and all bytes of other characters stay, the rest counts as space.
_LETTERS = np.full(256, ord(" "), np.uint32)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def presence(texts: pa.Array) -> np.ndarray:
    """One row for each lower-case text: 1 where a sequence occurs in it."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in enumerate(texts):
        data = _LETTERS[np.frombuffer(b" " + text.as_buffer().to_pybytes() + b" ", np.uint8)]
        code = np.zeros(len(data), np.uint32)
        for n in range(1, LONGEST + 1):
            code = code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(1)
            out[row, (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
    return out


@dataclass(frozen=True)
class Model:
    """``landmarks`` as presence rows; ``weights`` and ``means`` give each language's score."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    means: np.ndarray

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        return _kernel(rows, self.landmarks)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """For each row and language about 1 if it is that language, about 0 if not."""
        return np.clip((self.kernel(rows) @ self.weights + self.means + 1) / 2, 0, 1)


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.outer(rows.sum(1), landmarks.sum(1)))
    return rows @ landmarks.T / np.maximum(norms, 1)


def fit(rows: np.ndarray, labels: list[str]) -> Model:
    """Train on presence rows and their languages."""
    languages = sorted(set(labels))
    order = np.random.default_rng(0).permutation(len(rows))
    landmarks = rows[order[:LANDMARKS]]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-6 * values.max(initial=0)
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(rows, landmarks) @ root
    target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    means = target.mean(0)
    solved = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ (target - means))
    return Model(languages, landmarks, (root @ solved).astype(np.float32), means.astype(np.float32))


def train(labelled: DataFrame, key: str = "doc_id") -> Model | None:
    """Fit a model on up to ``SAMPLE_PER_LANGUAGE`` texts of each ``lang``, chosen by a hash of the key.

    Rows without a text or language don't count; without any other row
    there is no model.  The driver gets the texts' presence bits only.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A draw leaves a few times as many rows as are needed, however common a language is.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("_of"))
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(2.0**53)
    drawn = labelled.select(key, "lang").join(F.broadcast(counts), "lang").where(draw * F.col("_of") < 4 * SAMPLE_PER_LANGUAGE)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(draw, key))
    chosen = drawn.withColumn("_n", nth).where(F.col("_n") <= SAMPLE_PER_LANGUAGE).select(key).distinct()
    # A few hundred keys for each language.
    sample = labelled.join(F.broadcast(chosen), key, "left_semi").select("lang", F.lower("text").alias("text"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                packed = np.packbits(presence(text_column(part.column("text"))).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in packed], pa.binary())], ["lang", "bits"])

    got = sorted((r["lang"], bytes(r["bits"])) for r in sample.mapInArrow(bits, "lang string, bits binary").collect())
    if not got:
        return None
    rows = np.unpackbits(np.frombuffer(b"".join(b for _, b in got), np.uint8).reshape(len(got), -1), axis=1)
    return fit(rows.astype(np.float32), [lang for lang, _ in got])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each document's whole text.

    A text that is null or has no letter is ``und`` with the score 0, as is
    every text without a model.  Input columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts):
        import pandas as pd

        known, scores = np.array(shared.value.languages, dtype=object), []
        for start in range(0, len(texts), ROWS):
            scores.append(shared.value.scores(presence(pa.array(texts.iloc[start:start + ROWS], pa.string()))))
        scores = np.concatenate(scores) if scores else np.zeros((0, len(known)))
        return_memory()
        best = scores.argmax(1) if len(scores) else np.zeros(0, int)
        return pd.DataFrame({"lang_pred": known[best], "score": scores.max(1, initial=0).astype(float)})

    # Rows without letters are scored as empty texts and then overruled.
    letters = has_letter(F.col("text"))
    found = unused(docs, "_p")
    scored = docs.withColumn(found, predict(F.when(letters, F.lower("text")).otherwise("")))
    return scored.withColumn("lang_pred", F.when(letters, F.col(found)["lang_pred"]).otherwise(UNKNOWN)).withColumn(
        "score", F.when(letters, F.col(found)["score"]).otherwise(0.0)).drop(found)
