"""Reports for the sales team, compared with plain Python over whole tables."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import rules
from leadsmith.operators import store as S
from leadsmith.plans import insights, listings, store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, name + ".parquet")).collect()


def _cleaned(spark, folder):
    elements = {(r.run_id, r.seq): r.record for r in _table(spark, folder, "raw_listings")}
    return rules.cleaned_rows([(*k, v) for k, v in elements.items()])


def _runs(spark, folder):
    """Each run with its start as a sortable time, a missing one first."""
    def time(text):
        t = text and datetime.fromisoformat(text)
        return t and (t if t.tzinfo else t.replace(tzinfo=timezone.utc)).timestamp()
    return {r.run_id: (r, time(r.scrape_date)) for r in _table(spark, folder, "scrape_runs")}


def _delisted(names, listed, runs):
    """``listed``: the ids of each run; ``runs``: search and time of each counted run."""
    order = {r: (t is not None, t or 0, r) for r, (_, t) in runs.items()}
    searches = defaultdict(list)
    for r in sorted(runs, key=order.get):
        searches[runs[r][0]].append(r)
    out = {}
    for i, name in names.items():
        own = [r for r in runs if i in listed[r]]
        if own and not any(i in listed[s[-1]] for s in searches.values()):
            last = max(own, key=order.get)
            out[i] = (name, last, sum(order[r] > order[last] for s in searches.values() if any(i in listed[r] for r in s) for r in s))
    return out


def test_delisted_contractors(spark, folder):
    listed = defaultdict(set)
    for rec in _cleaned(spark, folder):
        listed[rec["run_id"]].add(rec["id"])
    runs = {k: ((r.zip_code, r.distance), t) for k, (r, t) in _runs(spark, folder).items() if r.error is None and listed[k]}
    names = {r.id: r.name for r in _table(spark, folder, "contractors")}
    got = store.delisted_contractors(spark, folder).collect()
    assert {r.id: (r.name, r.last_run_id, r.missed_runs) for r in got} == _delisted(names, listed, runs)


def test_delisting_over_several_searches(spark):
    # Made-up searches s and t: run 3 has no time and comes first, run 9 listed nothing.
    runs = {1: ("s", 10), 2: ("s", 20), 3: ("t", None), 4: ("t", 15), 5: ("t", 30), 6: ("s", 30), 9: ("t", 99)}
    listed = defaultdict(set, {1: {"a", "b", "c"}, 2: {"a", "b"}, 3: {"b", "d"}, 4: {"b", "x"}, 5: {"c", "y"}, 6: {"y"}})
    counted = {r: v for r, v in runs.items() if listed[r]}
    names = {i: i.upper() for i in "abcdz"}
    got = S.delisted(spark.createDataFrame(list(names.items()), "id string, name string"),
                     spark.createDataFrame([(r, i) for r, ids in listed.items() for i in ids], "run_id long, id string"),
                     spark.createDataFrame([(r, s, 25, t) for r, (s, t) in runs.items()], "run_id long, zip_code string, distance int, t long").select(
                         "run_id", "zip_code", "distance", F.timestamp_seconds("t").alias("scraped_at"))).collect()
    assert {r.id: (r.name, r.last_run_id, r.missed_runs) for r in got} == _delisted(names, listed, counted)
    assert {r.id: r.missed_runs for r in got} == {"a": 1, "b": 2, "d": 2}


def test_outreach_list(spark, folder):
    asked = {r.response_id: r.requested_at for r in _table(spark, folder, "model_responses")}
    newest = {}
    accepted = insights.accepted_candidates(spark, folder).collect()
    for b in accepted:
        if b.contractor_id not in newest or (asked[b.response_id], b.response_id) > (asked[newest[b.contractor_id].response_id], newest[b.contractor_id].response_id):
            newest[b.contractor_id] = b
    rows = [(c, newest.get(c.id)) for c in _table(spark, folder, "contractors") if c.high_value_prospect]

    def order(row):
        c, b = row
        p = b.contact_priority if b and b.contact_priority in range(1, 6) else 0
        return -p, c.data_quality_score is None, -(c.data_quality_score or 0), c.name, c.id

    want = [(i + 1, c.id, c.name, c.phone, c.website, c.city, c.state, c.rating, *(
        (b.response_id, b.contact_priority, b.summary, b._points, b._products, b.engagement_strategy) if b else [None] * 6))
        for i, (c, b) in enumerate(sorted(rows, key=order))]
    got = sorted(map(tuple, insights.outreach_list(spark, folder).collect()))
    assert got == want and any(r[8] is None for r in want) and any(r[8] for r in want)


def test_rating_trend(spark, folder):
    runs, best = _runs(spark, folder), {}
    for rec in _cleaned(spark, folder):
        key, rank = (rec["id"], rec["run_id"]), (rec["rating"] is not None, rec["data_quality_score"], -rec["seq"])
        if key not in best or rank > best[key][0]:
            best[key] = rank, rec["rating"]
    want, trends = {}, defaultdict(list)
    for i, run in best:
        t = runs[run][1] if run in runs else None
        trends[i].append((t is not None, t or 0, run))
    for i, order in trends.items():
        rated = []
        for _, _, run in sorted(order):
            want[i, run] = [best[i, run][1], rated[-1] if rated else None]
            rated += [r for r in [best[i, run][1]] if r is not None]
        for _, _, run in order:
            want[i, run].append(len(rated) > 1 and rated[-1] < rated[-2])
    got = {(r.id, r.run_id): [r.rating, r.previous_rating, r.falling] for r in listings.rating_trend(spark, folder).collect()}
    assert got == want and any(v[2] for v in want.values())


def test_field_conversions_skip_nulls(spark, folder):
    marked = {"name": lambda c: F.concat(c, F.lit("!")), "phone": lambda c: F.lit("gone"), "rating": lambda c: -c}
    want = {(r["run_id"], r["seq"]): (r["name"] and r["name"] + "!", r["phone"] and "gone", r["rating"] and -r["rating"]) for r in _cleaned(spark, folder)}
    got = {(r.run_id, r.seq): (r.name, r.phone, r.rating) for r in listings.field_processors(spark, folder, marked).collect()}
    assert got == want and any(v[0] is None for v in want.values())
