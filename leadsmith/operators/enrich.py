"""Deduplication and enrichment of cleaned records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Service phrases searched for in descriptions, in output order.
SERVICE_VOCABULARY = (
    "residential roofing", "commercial roofing", "roof replacement", "roof repair",
    "roof inspection", "roof maintenance", "emergency roof repair", "storm damage",
    "shingle roofing", "metal roofing", "flat roofing", "tile roofing", "slate roofing",
    "gutter installation", "skylight installation", "insulation", "ventilation",
)

HIGH_VALUE_THRESHOLD = 4


def dedup_best(cleaned: DataFrame) -> DataFrame:
    """Keep the best row per ``id``: highest score, then lowest ``(run_id, seq)``.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before
    the exchange, so a hot id is cut to one row per task before the
    shuffle; rows are never merged.  That step sorts whole rows, so they are
    first dealt into partitions of a bounded size, however large the files are.
    """
    w = Window.partitionBy("id").orderBy(F.desc("data_quality_score"), "run_id", "seq")
    return (
        cleaned.hint("rebalance", "run_id", "seq").withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def cert_count(certs: Column) -> Column:
    return F.coalesce(F.size(certs), F.lit(0))


def estimate_size(certs: Column) -> Column:
    n = cert_count(certs)
    return F.when(n >= 3, "Large").when(n >= 1, "Medium").otherwise("Small")


def tag_services(description: Column, vocabulary=SERVICE_VOCABULARY) -> Column:
    """Vocabulary phrases that occur (case-insensitively) in the description.

    The filter evaluates all of its condition for each phrase, so the
    description comes to it in lower case, as the one item of a list.
    """
    phrases = F.array(*[F.lit(p) for p in vocabulary])
    found = F.transform(
        F.array(F.lower(description)),
        lambda low: F.filter(phrases, lambda p: F.coalesce(F.contains(low, p), F.lit(False))))
    return found[0]


def prospect_points(rating: Column, certs: Column, score: Column, size: Column) -> Column:
    n = cert_count(certs)
    return (
        F.when(rating >= 4.5, 2).when(rating >= 4.0, 1).otherwise(0)
        + F.when(n >= 3, 2).when(n >= 1, 1).otherwise(0)
        + F.when(score >= 0.8, 1).otherwise(0)
        + F.when(size == "Large", 2).when(size == "Medium", 1).otherwise(0)
    )


def flag_high_value(rating: Column, certs: Column, score: Column,
                    threshold: int = HIGH_VALUE_THRESHOLD) -> Column:
    return prospect_points(rating, certs, score, estimate_size(certs)) >= threshold


def enrich(cleaned: DataFrame, vocabulary=SERVICE_VOCABULARY,
           threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Add years in business (unknown), size, services and the prospect flag."""
    return cleaned.withColumns({
        "years_in_business": F.lit(None).cast("int"),
        "estimated_size": estimate_size(F.col("certifications")),
        "services": tag_services(F.col("description"), vocabulary),
        "high_value_prospect": flag_high_value(
            F.col("rating"), F.col("certifications"), F.col("data_quality_score"), threshold),
    })
