"""Loading batches into the store and reading it back."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from leadsmith.operators import store as S
from leadsmith.plans import store as P

BATCH_SCHEMA = ("run_id long, seq long, id string, name string, rating double, address string, phone string, "
                "website string, description string, source string, zip_code string, city string, "
                "state string, processed_date timestamp, data_quality_score double, years_in_business int, "
                "estimated_size string, high_value_prospect boolean, certifications array<string>, "
                "services array<string>")


def _row(seq, id_, name="Alder", phone="555", certs=None, services=None, score=0.5, run_id=1):
    return (run_id, seq, id_, name, 4.0, "1 Mill Rd", phone, None, None, "directory", "01002", None, None,
            None, score, None, "Small", False, certs, services)


def _ts(s):
    return F.lit(s).cast("timestamp")


@pytest.fixture()
def empty_base(spark, scratch):
    base = os.path.join(scratch, "base")
    for name in ("contractors", "certifications", "contractor_certifications", "services", "contractor_services"):
        spark.createDataFrame([], S.TABLE_SCHEMAS[name]).write.parquet(os.path.join(base, name + ".parquet"))
    return base


def _load(spark, rows, root, base, ts):
    return P.load_batch(spark, spark.createDataFrame(rows, BATCH_SCHEMA), root, base, _ts(ts))


def _links(spark, run, table, dim, id_col):
    links = S.named_links(run.table(spark, table), run.table(spark, dim), id_col, "n")
    return sorted((r.contractor_id, r.n) for r in links.collect())


def test_two_loads(spark, scratch, empty_base):
    root = os.path.join(scratch, "store")
    first = _load(spark, [_row(0, "a", certs=["A", "B"], services=["roof repair"]),
                          _row(1, "b", certs=["A", "B"])], root, empty_base, "2025-01-01 00:00:00")
    assert first.imported == 2
    second = _load(spark, [_row(0, "a", phone=None, certs=[], services=["Roof Repair"]),
                           _row(1, "b", certs=["C", "C"]),
                           _row(2, "", certs=["Z"]), _row(3, None, certs=["Z"])],
                   root, empty_base, "2025-02-01 00:00:00")
    assert second.imported == 2
    rows = {r.id: r for r in second.table(spark, "contractors").collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].phone is None
    assert rows["a"].created_at == dt.datetime(2025, 1, 1) and rows["a"].updated_at == dt.datetime(2025, 2, 1)
    assert _links(spark, second, "contractor_certifications", "certifications", "certification_id") == \
        [("a", "A"), ("a", "B"), ("b", "C")]
    assert _links(spark, second, "contractor_services", "services", "service_id") == [("a", "Roof Repair")]
    dims = [r.name for r in second.table(spark, "certifications").collect()]
    assert sorted(dims) == ["A", "B", "C"]
    ids = [r.id for r in second.table(spark, "certifications").collect()]
    assert len(set(ids)) == len(ids)


def test_repeated_id_takes_last_row_and_last_nonempty_list(spark, scratch, empty_base):
    root = os.path.join(scratch, "store")
    run = _load(spark, [_row(0, "a", name="First", certs=["A"]), _row(1, "a", name="Second", certs=[])],
                root, empty_base, "2025-01-01 00:00:00")
    assert run.imported == 2
    assert run.table(spark, "contractors").first().name == "Second"
    assert _links(spark, run, "contractor_certifications", "certifications", "certification_id") == [("a", "A")]


@pytest.mark.parametrize("bad", [_row(0, "a", name=None), _row(0, "a", certs=["A", None])])
def test_bad_batch_changes_nothing(spark, scratch, empty_base, bad):
    root = os.path.join(scratch, "store")
    _load(spark, [_row(0, "k", certs=["A"])], root, empty_base, "2025-01-01 00:00:00")
    before = P.store.latest_version(spark, root)
    with pytest.raises(P.BatchRejected):
        _load(spark, [bad], root, empty_base, "2025-02-01 00:00:00")
    assert P.store.latest_version(spark, root) == before


def test_missing_flag_becomes_false_and_nulls_overwrite(spark, empty_base, scratch):
    old = spark.createDataFrame(
        [("a", "Old", 3.0, "x", "555", "w", "d", "s", "z", "c", "st", None, 0.1, 5, "Large", True,
          dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))], S.TABLE_SCHEMAS["contractors"].replace(" not null", ""))
    batch = spark.createDataFrame([_row(0, "a", phone=None)[:17] + (None,) + _row(0, "a")[18:]], BATCH_SCHEMA)
    got = S.upsert_contractors(old, batch, _ts("2025-01-01 00:00:00")).first()
    assert (got.phone, got.high_value_prospect, got.years_in_business, got.created_at) == \
        (None, False, None, dt.datetime(2024, 1, 1))


def test_statistics_labels_and_empty_tables(spark):
    c = spark.createDataFrame(
        [("a", None, None, True), ("b", "", 4.0, False), ("c", "Unknown", 5.0, True), ("d", "Large", None, False)],
        "id string, estimated_size string, rating double, high_value_prospect boolean")
    i = spark.createDataFrame([(1, None), (2, 4), (3, 4)], "id long, contact_priority int")
    got = S.statistics(c, i).first()
    assert (got.total_contractors, got.high_value_prospects, got.average_rating, got.total_insights) == (4, 2, 4.5, 3)
    assert got.company_sizes == {"Unknown": 3, "Large": 1}
    assert got.contact_priorities == {"Unknown": 1, "4": 2}
    empty = S.statistics(c.limit(0), i.limit(0)).first()
    assert (empty.total_contractors, empty.company_sizes, empty.average_rating, empty.contact_priorities) == \
        (0, {}, None, {})


def test_listing_order(spark):
    rows = [("x", "alder", 0.5), ("y", "Birch", 0.5), ("z", "Cedar", None), ("w", None, 0.5)]
    c = spark.createDataFrame([(i, n, s, False) for i, n, s in rows],
                              "id string, name string, data_quality_score double, high_value_prospect boolean")
    for col in S.CONTRACTOR_COLUMNS:
        if col not in c.columns:
            c = c.withColumn(col, F.lit(None).cast("string"))
    links = spark.createDataFrame([], "contractor_id string, certification_id long")
    slinks = spark.createDataFrame([], "contractor_id string, service_id long")
    dim = spark.createDataFrame([], "id long, name string")
    page = S.list_contractors(c, links, dim, slinks, dim, limit=10).orderBy("position").collect()
    assert [r.name for r in page] == ["Birch", "alder", None, "Cedar"]
    assert [r.position for r in page] == [1, 2, 3, 4]
    assert page[0].certifications == [] and page[0].services == []


def test_listing_pages_are_disjoint_and_complete(spark, sf001):
    full = P.list_contractors(spark, sf001, limit=None).collect()
    pages = []
    for offset in range(0, len(full) + 700, 700):
        page = P.list_contractors(spark, sf001, limit=700, offset=offset).collect()
        pages.extend(sorted(page, key=lambda r: r.position))
    assert [r.id for r in pages] == [r.id for r in sorted(full, key=lambda r: r.position)]
    assert [r.position for r in pages] == list(range(1, len(full) + 1))
    hv = P.list_contractors(spark, sf001, limit=None, high_value_only=True).collect()
    assert all(r.high_value_prospect for r in hv)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("contractors", "contractor_certifications", "certifications", "contractor_services", "services",
              "insights"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_nesting_matches_sql(spark, sf001):
    got = {r.id: r.certifications for r in P.nest_certifications(spark, sf001).collect()}
    want = dict(_duck(sf001, """
        SELECT c.id, coalesce(list_sort(list_distinct(list(d.name) FILTER (WHERE d.name IS NOT NULL))), [])
        FROM contractors c
        LEFT JOIN contractor_certifications l ON l.contractor_id = c.id
        LEFT JOIN certifications d ON d.id = l.certification_id
        GROUP BY c.id"""))
    assert got == {k: list(v) for k, v in want.items()}


def test_statistics_match_sql(spark, sf001):
    got = P.statistics_report(spark, sf001).first()
    (n, hv, avg, ni), = _duck(sf001, """
        SELECT (SELECT count(*) FROM contractors), (SELECT count(*) FILTER (WHERE high_value_prospect)
        FROM contractors), (SELECT avg(rating) FROM contractors), (SELECT count(*) FROM insights)""")
    assert (got.total_contractors, got.high_value_prospects, got.total_insights) == (n, hv, ni)
    assert got.average_rating == pytest.approx(avg, rel=1e-12)
    sizes = dict(_duck(sf001, """SELECT CASE WHEN estimated_size IS NULL OR estimated_size = '' THEN 'Unknown'
        ELSE estimated_size END k, count(*) FROM contractors GROUP BY k"""))
    assert got.company_sizes == sizes


def test_prospect_changes(spark):
    old = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", False)],
                                "id string, high_value_prospect boolean")
    new = spark.createDataFrame([("a", "A", True), ("b", "B", True), ("c", "C", False), ("d", "D", False),
                                 ("e", "E", True), ("f", "F", False)],
                                "id string, name string, high_value_prospect boolean")
    got = sorted((r.id, r.change) for r in S.prospect_changes(old, new).collect())
    assert got == [("b", "gained"), ("c", "lost"), ("e", "new")]


def test_prospect_changes_on_tables(spark, sf001, scratch):
    got = {r.id: r.change for r in P.prospect_changes(spark, sf001, out=scratch).collect()}
    before = {r.id: r.high_value_prospect for r in spark.read.parquet(sf001 + "/contractors.parquet").collect()}
    after = {r.id: r.high_value_prospect for r in P.upsert_contractors(spark, sf001).collect()}
    want = {}
    for i, now in after.items():
        was = before.get(i)
        if was is None and now:
            want[i] = "new"
        elif was is False and now:
            want[i] = "gained"
        elif was and not now:
            want[i] = "lost"
    assert got == want


def test_zip_summary_on_tables(spark, sf001):
    contractors = spark.read.parquet(sf001 + "/contractors.parquet").collect()
    insights = spark.read.parquet(sf001 + "/insights.parquet").collect()
    briefs = {}
    for i in insights:
        briefs[i.contractor_id] = briefs.get(i.contractor_id, 0) + 1
    want = {}
    for c in contractors:
        z = want.setdefault(c.zip_code, [0, 0, [], 0])
        z[0] += 1
        z[1] += 1 if c.high_value_prospect else 0
        if c.rating is not None:
            z[2].append(c.rating)
        z[3] += briefs.get(c.id, 0)
    got = {r.zip_code: r for r in P.zip_summary(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (n, hv, ratings, b) in want.items():
        r = got[k]
        assert (r.contractors, r.prospects, r.insights) == (n, hv, b)
        assert (r.average_rating is None) == (not ratings)
        if ratings:
            assert abs(r.average_rating - sum(ratings) / len(ratings)) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_brute_force_on_tables(spark, data_root, folder, scratch):
    from leadsmith.plans import listings as L

    d = os.path.join(data_root, folder)
    ts = dt.datetime(2026, 1, 1)
    batch = [r.asDict() for r in L.processed_rows(spark, d).collect()
             if r.name is not None and not any(c is None for c in (r.certifications or []))]
    old = {r.id: r.asDict() for r in spark.read.parquet(d + "/contractors.parquet").collect()}
    dims = {r.id: r.name for r in spark.read.parquet(d + "/certifications.parquet").collect()}
    old_links = {}
    for r in spark.read.parquet(d + "/contractor_certifications.parquet").collect():
        if r.certification_id in dims:
            old_links.setdefault(r.contractor_id, set()).add(dims[r.certification_id])
    want = dict(old)
    links = {k: set(v) for k, v in old_links.items()}
    for b in batch:
        if not b["id"]:
            continue
        row = {c: b[c] for c in S.DATA_COLUMNS}
        row["high_value_prospect"] = bool(row["high_value_prospect"])
        row["created_at"] = old[b["id"]]["created_at"] if b["id"] in old else ts
        row["updated_at"] = ts
        want[b["id"]] = {"id": b["id"], **row}
        if b["certifications"]:
            links[b["id"]] = set(b["certifications"])
    got = {r.id: r.asDict() for r in P.upsert_contractors(spark, d, out=scratch + "/a").collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in S.DATA_COLUMNS:
            assert got[k][c] == w[c], (k, c)
    got_links = {}
    for r in P.certification_links(spark, d, out=scratch + "/b").collect():
        got_links.setdefault(r.contractor_id, set()).add(r.certification)
    assert got_links == {k: v for k, v in links.items() if v}
    names = {r.name for r in P.certification_dim(spark, d, out=scratch + "/c").collect()}
    assert names == set(dims.values()) | {c for b in batch if b["id"] for c in (b["certifications"] or [])}


def test_a_load_sorts_rows_only_after_they_are_dealt_by_id(spark, sf0001, scratch, monkeypatch):
    from leadsmith.plans import listings
    from leadsmith.plans.common import AS_OF, run_time

    monkeypatch.setattr(P, "_load_staged", lambda spark, staged, *_: staged)
    batch = P.run_import(spark, listings.processed_rows(spark, sf0001), scratch, None, run_time(AS_OF))
    plan = S.loadable(batch)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]


def test_a_load_takes_new_names_from_the_stored_rows_without_dealing_them(spark, sf0001, scratch, monkeypatch):
    from leadsmith.plans import listings
    from leadsmith.plans.common import AS_OF, run_time

    plans = []
    extend = S.extend_dimension
    monkeypatch.setattr(S, "extend_dimension", lambda dim, names: plans.append(
        names._jdf.queryExecution().executedPlan().toString()) or extend(dim, names))
    run = P.run_import(spark, listings.processed_rows(spark, sf0001), scratch, sf0001, run_time(AS_OF))
    assert run.imported > 0 and len(plans) == 2 and not any("Exchange" in plan for plan in plans)
