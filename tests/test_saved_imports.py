"""Saved processed and insight files loaded into the store, against plain Python."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from leadsmith.plans import insights, store

TABLES = ("contractors", "certifications", "contractor_certifications", "services", "contractor_services", "insights")
COLUMNS = ("name", "rating", "address", "phone", "description", "website", "source", "zip_code", "city", "state", "data_quality_score",
           "years_in_business", "estimated_size")


def _lists(bodies):
    for i, body in enumerate(bodies):
        try:
            v = json.loads(body) if isinstance(body, str) else body
        except ValueError:
            continue
        found = v.get("data") if isinstance(v, dict) else v
        if isinstance(found, list):
            yield i, found


def _contractors(bodies, old, links):
    loaded, lists = {}, {k: dict(v) for k, v in links.items()}
    for i, found in _lists(bodies):
        named = [e for e in found if isinstance(e, dict) and e.get("id")]
        if any(not isinstance(e, dict) for e in found) or any(
                e.get("name") is None or None in (e.get("certifications") or []) + (e.get("services") or []) for e in named):
            continue
        for seq, e in enumerate(found):
            if e.get("id"):
                loaded[e["id"]] = (i, seq, e)
                for k in lists:
                    if e.get(k):
                        lists[k][e["id"]] = sorted(set(e[k]))
    out = {}
    for key, (i, seq, e) in loaded.items():
        date = e.get("processed_date") and datetime.fromisoformat(e["processed_date"]).replace(tzinfo=None)
        out[key] = (i, seq, key not in old, *(e.get(c) for c in COLUMNS), date, bool(e.get("high_value_prospect")),
                    *(lists[k].get(key, []) for k in ("certifications", "services")))
    return out


def _old(spark, folder):
    ids = {r.id for r in store.read_table(spark, folder, "contractors").select("id").collect()}
    names = {k: {r.id: r[k] for r in job(spark, folder).collect()}
             for k, job in (("certifications", store.nest_certifications), ("services", store.nest_services))}
    return ids, names


def _imported(spark, folder, out=None):
    rows = store.import_saved_contractors(spark, folder, out=out).collect()
    got = {r.id: (r.file_id, r.seq, r.is_new, *(r[c] for c in COLUMNS), r.processed_date and r.processed_date.replace(tzinfo=None),
                  r.high_value_prospect, r.certifications, r.services) for r in rows}
    assert len(got) == len(rows)
    return got


def test_saved_contractors_of_the_tables(spark, sf001):
    files = spark.read.parquet(sf001 + "/envelope_files.parquet").filter("kind = 'processed'").orderBy("file_id").collect()
    want = _contractors([f.body for f in files], *_old(spark, sf001))
    assert {k: (files.index(next(f for f in files if f.file_id == v[0])), *v[1:]) for k, v in _imported(spark, sf001).items()} == want and want


BRIEFS = [
    {"contractor_id": "a", "summary": "S", "selling_points": ["x", "x", ""], "recommended_products": [], "engagement_strategy": None,
     "contact_priority": 9, "model": "m", "generated_at": "2020-01-01"},
    {"contractor_id": "nobody"}, {"contractor_id": "a", "selling_points": ["x"]}, {"contractor_id": "a", "selling_points": ["x"]},
    {"summary": "no contractor"}, {"contractor_id": None}, {"contractor_id": "a", "selling_points": None},
    {"contractor_id": "a", "recommended_products": ["x", None]}, {"contractor_id": "a", "contact_priority": "5"},
    {"contractor_id": "a", "summary": 5}, {"contractor_id": "a", "selling_points": "x"}, "text", None, 5, ["a"],
]


def _brief(e):
    """An accepted brief's fields, or None."""
    if not isinstance(e, dict) or not isinstance(e.get("contractor_id"), str):
        return None
    lists = [e.get(k, []) for k in ("selling_points", "recommended_products")]
    texts = [e.get(k) for k in ("summary", "engagement_strategy")]
    if any(not isinstance(v, list) or not all(isinstance(x, str) for x in v) for v in lists) or any(
            not isinstance(t, str | None) for t in texts) or not isinstance(e.get("contact_priority"), int | None):
        return None
    return e["contractor_id"], texts[0], *lists, texts[1], e.get("contact_priority")
