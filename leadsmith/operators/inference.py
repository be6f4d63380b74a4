"""Calling a language model and counting prompt tokens on Spark executors.

The caller supplies the model as a *client factory*: a picklable
zero-argument callable that returns an object with
``complete(prompt: str) -> str``.  Each Spark task builds one client and
works through its rows in paced batches, retrying failed calls with a
clamped exponential wait.  The number of partitions bounds how many calls
run at once, so a rate limit per client is the global limit divided by
the partition count.

Calls have side effects and Spark may run a task again, so answers are
meant to be written to a table straight away and parsed from there
(see :mod:`leadsmith.plans.insights`); delivery is at least once.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Callable, Iterator
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The Python code that runs inside tasks is shipped with each task, so
# executors need only pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = StructType([
    StructField("contractor_id", StringType()),
    StructField("prompt_hash", StringType()),
    StructField("model", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("response", StringType()),
    StructField("error", StringType()),
    StructField("attempts", IntegerType()),
])


@dataclass(frozen=True)
class CallPolicy:
    """Pacing and retry settings of model calls."""

    batch_size: int = 5
    pause_seconds: float = 2.0
    max_attempts: int = 3
    min_wait_seconds: float = 2.0
    max_wait_seconds: float = 30.0

    def wait(self, attempt: int) -> float:
        return min(self.max_wait_seconds, max(self.min_wait_seconds, 2.0 ** attempt))


class DryRunClient:
    """An offline stand-in model that answers every prompt with a fixed-form brief.

    It lets the whole insight job run without network access; the brief is
    built from the prompt's own ``Name:`` and ``Services:`` lines.
    """

    model = "dry-run"

    def complete(self, prompt: str) -> str:
        name = _line_value(prompt, "Name")
        services = _line_value(prompt, "Services")
        digest = int(hashlib.md5(prompt.encode("utf-8")).hexdigest()[:8], 16)
        return json.dumps({
            "summary": f"{name} is a roofing contractor listed in the directory.",
            "selling_points": ["Listed in the directory", f"Offers {services}"],
            "recommended_products": ["Roofing underlayment", "Ventilation products"],
            "engagement_strategy": "Introduce our product line with a sample order.",
            "contact_priority": 1 + digest % 5,
        })


def _line_value(prompt: str, label: str) -> str:
    m = re.search(r"^" + re.escape(label) + r": (.*)$", prompt, re.MULTILINE)
    return m.group(1) if m else ""


def _call(client, prompt: str, policy: CallPolicy, sleep: Callable[[float], None]):
    error = None
    for attempt in range(1, policy.max_attempts + 1):
        try:
            return client.complete(prompt), None, attempt
        except Exception as exc:  # any failure of the call is retried
            error = f"{type(exc).__name__}: {exc}"
            if attempt < policy.max_attempts:
                sleep(policy.wait(attempt))
    return None, error, policy.max_attempts


def call_model(prompts: DataFrame, client_factory: Callable[[], object],
               policy: CallPolicy = CallPolicy(), partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One stored answer per ``(id, prompt, prompt_hash)`` row, as ``RESPONSE_SCHEMA``.

    ``partitions`` bounds the number of concurrent clients; by default the
    input's own partitioning is kept.
    """
    src = prompts.select("id", "prompt", "prompt_hash")
    if partitions:
        src = src.repartition(partitions, "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        model = getattr(client, "model", type(client).__name__)
        pending = 0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if pending and pending % policy.batch_size == 0 and policy.pause_seconds > 0:
                    sleep(policy.pause_seconds)
                requested = pd.Timestamp.now(tz="UTC").tz_localize(None)
                response, error, attempts = _call(client, row.prompt, policy, sleep)
                out.append((row.id, row.prompt_hash, model, requested, response, error, attempts))
                pending += 1
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())

    return src.mapInPandas(run, RESPONSE_SCHEMA)


# --- token counts ------------------------------------------------------------------

# Word pieces as most byte-pair tokenizers split them: letters, digits, other symbols.
_PIECES = r"[\p{L}\p{M}]+|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]+"


def estimated_tokens(text: Column) -> Column:
    """A JVM-side token estimate: the number of word pieces of the text."""
    return F.regexp_count(text, F.lit(_PIECES))


def token_counts(prompts: DataFrame, tokenizer_factory: Callable[[], Callable[[str], list]] | None = None,
                 text_col: str = "prompt") -> DataFrame:
    """Add ``tokens``: with a caller-supplied tokenizer, or the JVM estimate.

    ``tokenizer_factory`` returns a callable that encodes one text into a
    token list; it is built once per task inside an iterator pandas UDF.
    """
    if tokenizer_factory is None:
        return prompts.withColumn("tokens", estimated_tokens(F.col(text_col)).cast("long"))

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = tokenizer_factory()
        for s in batches:
            yield s.map(lambda t: None if t is None else len(encode(t))).astype("Int64")

    return prompts.withColumn("tokens", count(F.col(text_col)))
