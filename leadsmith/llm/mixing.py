"""Mixing sources to target weights.

A corpus rarely holds its sources in the proportions that a model should
see.  The mix gives every source a share by weight, never more than
``max_repeats`` times its own words, and reaches it by repeating or
leaving out whole documents: a source whose share is ``r`` times its size
takes each document ``floor(r)`` times, and once more with a probability of
the fraction of ``r``.  That draw is a hash of the document's key, so every
run takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged, unused, with_position
from leadsmith.llm.words import WORD_PATTERN

#: Up to this many sources, their rates are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000
#: Parts into which the documents of a source are dealt in that shuffle.
SALTS = 64
#: Seeds of the draws that are tried for each source.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources sorted by code point, null last, take the ``weights`` in turn.
    Together the targets are the size of the corpus.  What a source can't
    take, because it would repeat more than ``max_repeats`` times, goes to
    the others by weight, until none is above its limit.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(sizes, [F.col("source").isNull(), F.col("source")], "place").select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"),
    )
    share, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * F.lit(share)
        row = ranked.agg(
            F.sum("source_size").alias("total"), F.count(F.when(above, 1)).alias("full"),
            F.sum(F.when(above, F.col("most")).otherwise(0)).alias("given"),
            F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not row["total"] or not row["weight"] or row["full"] == full:
            break
        share, full = (row["total"] - row["given"]) / row["weight"], row["full"]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(share))
    return ranked.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, seed: Column, key: str) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col(key)), 11) / F.lit(2.0**53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _with_sources(docs: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """Join one row per source to its documents, of which one source may have most."""
    of, salt, part = (unused(docs, c) for c in ("_of", "_salt", "_part"))
    sources = sources.withColumnRenamed("source", of)
    same = F.col("source").eqNullSafe(F.col(of))
    if sources.count() <= BROADCAST_SOURCES:
        return docs.join(F.broadcast(sources), same).drop(of)
    dealt = sources.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = docs.withColumn(salt, F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, same & (F.col(salt) == F.col(part))).drop(of, salt, part)


def source_rates(sized: DataFrame, key: str = "doc_id", **targets) -> DataFrame:
    """``source, source_size, target, rate, seed``: how often to take a source's documents.

    The draws of a source use the seed, of ``SEEDS`` tried on all of its
    documents, whose words come nearest to the target.  A source without
    words has the target and the rate 0.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = staged(source_targets(sized, **targets).withColumn("rate", rate), "mixing", narrow=True)
    taken = [F.sum(_copies(F.col("rate"), F.lit(i), key) * F.col("size")).alias(f"_{i}") for i in range(SEEDS)]
    tried = _with_sources(sized.select(key, "source", "size"), rates, key).groupBy("source", "target").agg(*taken)
    misses = F.array(*(F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("miss"), F.lit(i).alias("seed"))
                       for i in range(SEEDS)))
    seeds = tried.select(F.col("source").alias("_source"), F.array_min(misses)["seed"].alias("seed"))
    return staged(rates.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mixing", narrow=True)


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``copies``, how often the mix takes a document, and its source's ``rates`` columns.

    Columns of these names in ``docs`` are replaced.  Rows with equal keys
    and sources get equal draws.
    """
    docs = docs.drop("copies", *(c for c in rates.columns if c != "source"))
    return _with_sources(docs, rates, key).withColumn("copies", _copies(F.col("rate"), F.col("seed"), key))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as ``copies`` says."""
    copy = unused(mixed, "_copy")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop(copy)
