"""Closed firms leave the store, the store fits in one file, and broken extractions are seen."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadsmith.operators import monitoring
from leadsmith.operators import store as S
from leadsmith.plans import listings, store
from leadsmith.sources import store as versions
from leadsmith.sources.envelopes import read_document, write_document
from test_reports import _cleaned, _runs, _table, folder

LINKS = {"contractor_certifications": ("certification_id", "certifications"), "contractor_services": ("service_id", "services")}


def test_closed_firms_leave_with_all_that_hangs_on_them(spark, folder, scratch):
    gone = {r.id for r in store.delisted_contractors(spark, folder).collect() if r.missed_runs >= 2}
    stay = {r.id for r in _table(spark, folder, "contractors")} - gone
    lost = defaultdict(Counter)
    for i in gone:
        lost[i]["closed"] = 1
    for name, (key, dim) in LINKS.items():
        known = {r.id for r in _table(spark, folder, dim)}
        for r in _table(spark, folder, name):
            if r.contractor_id not in stay or r[key] not in known:
                lost[r.contractor_id][name] += 1
    for r in _table(spark, folder, "insights"):
        if r.contractor_id not in stay:
            lost[r.contractor_id]["insights"] += 1
    want = {i: (bool(c["closed"]), c["contractor_certifications"], c["contractor_services"], c["insights"]) for i, c in lost.items()}
    got = store.drop_closed_firms(spark, folder, out=scratch).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0
    # The job finds nothing to do in its own result.
    again = os.path.join(scratch, "again")
    os.makedirs(again)
    made = os.path.join(scratch, "tables", versions.latest_version(spark, scratch))
    for name in ("contractors", *LINKS, "insights", "certifications", "services", "raw_listings", "scrape_runs"):
        own = os.path.join(made, name)
        os.symlink(own if os.path.isdir(own) else os.path.join(folder, name + ".parquet"), os.path.join(again, name + ".parquet"))
    assert store.drop_closed_firms(spark, again).collect() == []


def test_lists_of_removed_briefs_go_too(spark):
    # Made-up store: b closes, so brief 2 and its lists go; brief 3 never had a contractor.
    t = {"contractors": spark.createDataFrame([("a",), ("b",)], "id string"),
         "insights": spark.createDataFrame([(1, "a"), (2, "b"), (3, "x")], "id long, contractor_id string")}
    for links, (key, dim) in LINKS.items():
        t[links] = spark.createDataFrame([("a", 1), ("a", 9), ("b", 1)], f"contractor_id string, {key} long")
        t[dim] = spark.createDataFrame([(1, "n")], "id long, name string")
    for lists, value in (("selling_points", "point"), ("recommended_products", "product")):
        t[lists] = spark.createDataFrame([(1, 0, "p"), (2, 0, "p"), (3, 0, "q")], f"insight_id long, pos int, {value} string")
    kept = S.without_contractors(t, spark.createDataFrame([("b",)], "id string"))
    assert {n: sorted(map(tuple, d.collect())) for n, d in kept.items()} == {
        "contractors": [("a",)], "insights": [(1, "a")], "contractor_certifications": [("a", 1)], "contractor_services": [("a", 1)],
        "selling_points": [(1, 0, "p")], "recommended_products": [(1, 0, "p")]}


def _plain(v):
    return None if isinstance(v, float) and not math.isfinite(v) else v


def test_the_store_as_one_file(spark, folder, scratch):
    path = os.path.join(scratch, "store.json")
    with open(path, "w") as f:
        f.write("an older file")
    got = {r.id: r for r in store.export_store_file(spark, folder, path).collect()}
    assert os.listdir(scratch).count("store.json") == 1 and not [n for n in os.listdir(scratch) if n.startswith("_writing")]
    with open(path, encoding="utf-8") as f:
        document = json.load(f)
    rows = _table(spark, folder, "contractors")
    lists = {n: {r.id: r[1] for r in nest(spark, folder).collect()} for n, nest in (
        ("certifications", store.nest_certifications), ("services", store.nest_services))}
    assert document["metadata"]["record_count"] == len(document["data"]) == len(rows) == len(got)
    saved = {r["id"]: r for r in document["data"]}
    for r in rows:
        want = {c: _plain(r[c]) if c in S.CONTRACTOR_COLUMNS else lists[c][r.id] for c in got[r.id].asDict()}
        assert got[r.id].asDict() == want
        time = r.processed_date and r.processed_date.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert saved[r.id] == want | {"processed_date": time}
    # Loading the file into an empty store gives the same rows.
    tables = os.path.join(scratch, "tables")
    for name, schema in S.TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(tables, name + ".parquet"))
    with open(path, encoding="utf-8") as f:
        files = [(1, None, "processed", "store.json", f.read())]
    spark.createDataFrame(files, "file_id long, run_id long, kind string, file_name string, body string").write.parquet(
        os.path.join(tables, "envelope_files.parquet"))
    loaded = store.import_saved_contractors(spark, tables).select(*next(iter(got.values())).asDict()).collect()
    assert {r.id: r for r in loaded} == {i: r for i, r in got.items() if i != ""}


def test_an_empty_file_and_odd_text(spark, scratch):
    path = os.path.join(scratch, "rows.json")
    # Made-up text with what could break a line or a string.
    texts = ['a"b', "line\nfeed\r\u2028", ",{}", " ", None]
    write_document(spark.createDataFrame([(t, float("nan")) for t in texts], "t string, x double").repartition(3), path, {"k": 1})
    with open(path, encoding="utf-8") as f:
        assert sorted((r["t"] or "") for r in json.load(f)["data"]) == sorted(t or "" for t in texts)
    assert sorted(json.loads(r.record)["t"] or "" for r in read_document(spark, path).collect()) == sorted(t or "" for t in texts)
    write_document(spark.createDataFrame([], "t string"), path, {"k": 1})
    with open(path, encoding="utf-8") as f:
        assert json.load(f) == {"data": [], "metadata": {"k": 1, "record_count": 0}}
    assert read_document(spark, path).count() == 0


def test_broken_extractions(spark, folder):
    runs, filled = _runs(spark, folder), defaultdict(Counter)
    for rec in _cleaned(spark, folder):
        filled[rec["run_id"]]["records"] += 1
        for f in monitoring.EXTRACTED_FIELDS:
            filled[rec["run_id"]][f] += bool(rec[f]) if f == "certifications" else rec[f] is not None
    want, before = {}, defaultdict(Counter)
    for run in sorted((r for r in filled if r in runs), key=lambda r: (runs[r][1] is not None, runs[r][1] or 0, r)):
        own, usual = filled[run], before[runs[run][0].source]
        for f in monitoring.EXTRACTED_FIELDS:
            share, known = own[f] / own["records"], usual[f] / usual["records"] if usual["records"] else None
            want[run, f] = (own["records"], share, known, known is not None and share < 0.9 * known)
        usual.update(own)
    got = listings.broken_extractions(spark, folder, max_ratio=0.9).collect()
    assert {(r.run_id, r.field): (r.records, r.filled_share, r.usual_share, r.broken) for r in got} == want
    assert len(got) == len(want) and any(v[3] for v in want.values())


def test_sums_over_a_group_in_many_partitions(spark):
    rows = [("a", i, i % 7) for i in range(500)] + [("b", 1, 5), (None, 2, 3), (None, 3, 4)]
    df = spark.createDataFrame(rows, "g string, i long, n long").repartition(5).withColumn("m", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = monitoring.totals_before(df, "g", ["i"], ("n", "m")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {(g, i): sum(n for h, j, n in rows if h == g and j < i) if any(h == g and j < i for h, j, _ in rows) else None for g, i, _ in rows}
    assert {(r.g, r.i): r.n_before for r in got} == want


def test_the_one_writer_of_a_file_reads_fewer_bytes_than_its_keys_have(spark, scratch, monkeypatch):
    stored = {}

    def dumps(*args, **options):
        stored.update({p: p.stat().st_size for p in Path(scratch).glob("_writing-*/rows/*.parquet")})
        return json_text(*args, **options)

    json_text = json.dumps
    monkeypatch.setattr(json, "dumps", dumps)
    write_document(spark.range(20_000).selectExpr("md5(string(id)) AS id"), os.path.join(scratch, "rows.json"), {})
    assert 0 < sum(stored.values()) < 20_000 * 32 * 0.8
