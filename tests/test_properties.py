"""Properties that hold whatever the data: partitioning, idempotence, accounting, plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadsmith.operators import enrich as E
from leadsmith.operators import records as R
from leadsmith.operators import store as S
from leadsmith.plans import insights as Q
from leadsmith.plans import listings as L
from leadsmith.plans import store as P

RUN_TS = "2025-06-01 00:00:00"


def _ts(text=RUN_TS):
    return F.lit(text).cast("timestamp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_processed_set_does_not_depend_on_partitioning(spark, sf001):
    raw = L.raw_listings(spark, sf001)
    one = E.enrich(E.dedup_best(R.clean(R.with_parsed(raw.repartition(1)), _ts())))
    many = E.enrich(E.dedup_best(R.clean(R.with_parsed(raw.repartition(7, "seq")), _ts())))
    assert _rows(one) == _rows(many)


def test_accepted_plus_rejected_is_the_input(spark, sf001):
    parsed = L.parse_listing_elements(spark, sf001)
    distinct = L.raw_listings(spark, sf001).select("run_id", "seq").distinct().count()
    by_status = dict(parsed.groupBy("status").count().collect())
    assert by_status["record"] + by_status["reject"] == distinct == parsed.count()
    outcomes = Q.split_failures(spark, sf001)
    assert outcomes.count() == spark.read.parquet(sf001 + "/model_responses.parquet").count()


def test_upsert_is_idempotent_apart_from_update_time(spark, sf001, scratch):
    base = os.path.join(scratch, "base")
    for name in P.LOADED_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    processed = L.processed_rows(spark, sf001)
    root = os.path.join(scratch, "store")
    first = P.run_import(spark, processed, root, base, _ts())
    second = P.run_import(spark, processed, root, base, _ts("2025-07-01 00:00:00"))
    cols = [c for c in S.CONTRACTOR_COLUMNS if c != "updated_at"]
    assert _rows(first.table(spark, "contractors").select(*cols)) == \
        _rows(second.table(spark, "contractors").select(*cols))
    for table in ("contractor_certifications", "contractor_services", "certifications", "services"):
        assert _rows(first.table(spark, table)) == _rows(second.table(spark, table))


def test_nesting_after_a_first_load_returns_each_list(spark, sf001, scratch):
    base = os.path.join(scratch, "base")
    for name in P.LOADED_TABLES:
        spark.createDataFrame([], S.TABLE_SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    processed = L.processed_rows(spark, sf001).filter(F.col("name").isNotNull())
    good = processed.filter(~F.exists(F.coalesce("certifications", F.array()), lambda e: e.isNull()))
    run = P.run_import(spark, good, os.path.join(scratch, "store"), base, _ts())
    nested = {r.id: r.certifications for r in S.nest_names(
        run.table(spark, "contractors"), run.table(spark, "contractor_certifications"),
        run.table(spark, "certifications"), "certification_id", "certifications").collect()}
    for r in good.collect():
        assert nested[r.id] == sorted(set(r.certifications or []))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_gathers_all_records(spark, sf001):
    plan = _plan(L.processed_rows(spark, sf001))
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
