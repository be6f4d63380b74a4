"""Routing, parsing and importing model answers."""

from __future__ import annotations

import json
import os
import re

import pytest

import rules
from leadsmith.operators.inference import CallPolicy, call_model
from leadsmith.plans import insights as Q

RESP_SCHEMA = "response_id long, contractor_id string, response string, error string"
DEFAULTS = (["Established local presence", "Listed in the directory"],
            ["Roofing underlayment", "Ventilation products"],
            "Introduce our product line with a sample order.")


def _responses(spark, texts, contractor="c1"):
    return spark.createDataFrame([(i, contractor, t, None) for i, t in enumerate(texts)], RESP_SCHEMA)


def _route(text: str):
    """Expected route of an answer, stated directly with Python's JSON parser."""
    stripped = text.strip()
    try:
        v = rules.strict_loads(stripped)
    except (ValueError, RecursionError):
        return "text"
    if not isinstance(v, dict):
        return "rejected"
    def ok_text(k):
        return v.get(k) is None or isinstance(v[k], str)
    def ok_list(k):
        x = v.get(k)
        return x is None or (isinstance(x, list) and all(e is None or isinstance(e, str) for e in x))
    p = v.get("contact_priority")
    ok_int = p is None or (isinstance(p, int) and not isinstance(p, bool))
    good = ok_text("summary") and ok_text("engagement_strategy") and ok_list("selling_points") \
        and ok_list("recommended_products") and ok_int
    return "json" if good else "rejected"


POINTS, PRODUCTS, STRATEGY = DEFAULTS
SECTIONS = "Recommended products:\n  - Nails  \n-Tar\nEngagement strategy:  Call  \nnoise"
MOVED_ON = "Selling points: x\n- p\nContact priority: 4\n- q"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routing_matches_brute_force_on_tables(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    responses = spark.read.parquet(sf001 + "/model_responses.parquet")
    rows = responses.collect()
    usable = {r.response_id: r.response for r in rows if r.error is None and r.response is not None}
    routed = {r.response_id: r.route for r in Q.parse_json_insights(spark, sf001).collect()}
    assert routed == {k: _route(v) for k, v in usable.items()}
    texts = {r.response_id for r in Q.parse_text_insights(spark, sf001).collect()}
    assert texts == {k for k, route in routed.items() if route == "text"}


def test_call_model_retries_and_records_failures(spark):
    class Flaky:
        model = "test"

        def __init__(self):
            self.calls = {}

        def complete(self, prompt):
            n = self.calls[prompt] = self.calls.get(prompt, 0) + 1
            if prompt == "always" or n < 3:
                raise RuntimeError("busy")
            return json.dumps({"summary": prompt})

    prompts = spark.createDataFrame([("a", "twice", "h1"), ("b", "always", "h2")], "id string, prompt string, "
                                    "prompt_hash string")
    policy = CallPolicy(pause_seconds=0, min_wait_seconds=0, max_wait_seconds=0)
    got = {r.contractor_id: r for r in call_model(prompts, Flaky, policy, sleep=lambda s: None).collect()}
    assert (got["a"].attempts, got["a"].error, json.loads(got["a"].response)) == (3, None, {"summary": "twice"})
    assert (got["b"].attempts, got["b"].response) == (3, None) and "busy" in got["b"].error


def test_resume_lists_unanswered(spark, sf001):
    contractors = spark.read.parquet(sf001 + "/contractors.parquet").collect()
    responses = spark.read.parquet(sf001 + "/model_responses.parquet").collect()
    answered = {r.contractor_id for r in responses if r.error is None and r.response is not None}
    got = {r.id for r in Q.resume_insight_requests(spark, sf001).collect()}
    assert got == {c.id for c in contractors} - answered


def test_generate_resumes_without_calling_again(spark, sf0001, scratch):
    from leadsmith.operators.inference import DryRunClient

    calls = spark.sparkContext.accumulator(0)

    class Counting(DryRunClient):
        def complete(self, prompt):
            calls.add(1)
            return super().complete(prompt)

    first = Q.generate_insights(spark, sf0001, client_factory=Counting, out=scratch)
    n_first = calls.value
    pending = Q.resume_insight_requests(spark, sf0001).count()
    assert n_first == pending and first.count() == pending
    second = Q.generate_insights(spark, sf0001, client_factory=Counting, out=scratch)
    assert calls.value == n_first and second.count() == 0


def test_stale_prospects_on_tables(spark, sf001):
    import datetime as dt

    contractors = spark.read.parquet(sf001 + "/contractors.parquet").collect()
    responses = spark.read.parquet(sf001 + "/model_responses.parquet").collect()
    as_of = dt.datetime(2025, 9, 1)
    newest = {}
    for r in responses:
        if r.error is None and r.response is not None:
            t = r.requested_at
            newest[r.contractor_id] = max(newest.get(r.contractor_id, t), t)
    cutoff = as_of - dt.timedelta(days=30)
    want = {c.id for c in contractors if c.high_value_prospect and (c.id not in newest or newest[c.id] < cutoff)}
    got = {r.id for r in Q.stale_prospects(spark, sf001, max_age_days=30, as_of="2025-09-01 00:00:00").collect()}
    assert got == want


def test_answers_of_earlier_rounds_survive_a_failed_job(spark, sf0001, scratch):
    from leadsmith.operators.inference import DryRunClient

    calls = spark.sparkContext.accumulator(0)
    pending = Q.resume_insight_requests(spark, sf0001).count()
    folder = os.path.join(scratch, "responses")

    class Dying(DryRunClient):
        """Stops the task, as a lost executor would, once a round is stored."""

        def complete(self, prompt):
            if os.path.exists(os.path.join(folder, "_SUCCESS")):
                raise SystemExit("made-up failure")
            return super().complete(prompt)

    class Counting(DryRunClient):
        def complete(self, prompt):
            calls.add(1)
            return super().complete(prompt)

    with pytest.raises(Exception):
        Q.generate_insights(spark, sf0001, client_factory=Dying, out=scratch, per_round=-(-pending // 3))
    kept = Q.stored_answers(spark, scratch).count()
    assert 0 < kept < pending
    Q.generate_insights(spark, sf0001, client_factory=Counting, out=scratch)
    assert calls.value == pending - kept


def test_rounds_do_not_grow_with_the_prompts():
    assert [Q.round_count(n) for n in (0, 10_000, 10_001, 10**6, 10**8)] == [1, 1, 2, 20, 20]
    assert Q.round_count(10**6, 1000) == 1000  # as asked for
