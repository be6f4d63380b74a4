"""The full refresh: optional stages that talk through stored outputs."""

from __future__ import annotations

import os

from leadsmith.plans import refresh as F
from leadsmith.sources import store


def _summary(df):
    return {r.stage: (r.status, r.rows) for r in df.collect()}


def test_stages_run_alone_and_together(spark, sf0001, scratch):
    only_load = _summary(F.run_full_refresh(spark, sf0001, crawl=False, process=False, out=scratch))
    assert only_load["load"] == ("no processed set", 0)
    full = _summary(F.run_full_refresh(spark, sf0001, out=scratch))
    assert full["crawl"][0] == full["process"][0] == full["load"][0] == "done"
    processed = store.read_latest(spark, scratch + "/processed", "processed")
    assert full["process"][1] == processed.count()
    crawled = spark.read.parquet(scratch + "/raw/records").select("run_id").distinct().count()
    assert crawled > 0
    load_again = _summary(F.run_full_refresh(spark, sf0001, crawl=False, process=False, out=scratch))
    assert load_again["load"][0] == "done" and load_again["crawl"] == ("skipped", 0)


def test_raw_history_keeps_stored_listings(spark, sf0001, scratch):
    F.run_full_refresh(spark, sf0001, process=False, load=False, out=scratch)
    history = {(r.run_id, r.seq) for r in F.raw_history(spark, sf0001, scratch).select("run_id", "seq").collect()}
    stored = {(r.run_id, r.seq) for r in spark.read.parquet(sf0001 + "/raw_listings.parquet").collect()}
    runs = {run for run, _ in stored}
    crawled = {(r.run_id, r.seq) for r in spark.read.parquet(scratch + "/raw/records").collect()}
    assert history == stored | {(run, seq) for run, seq in crawled if run not in runs}


def test_refreshed_set_has_every_processed_listing(spark, sf0001, scratch):
    from leadsmith.plans import listings

    F.run_full_refresh(spark, sf0001, load=False, out=scratch)
    refreshed = {r.id for r in store.read_latest(spark, scratch + "/processed", "processed").select("id").collect()}
    assert {r.id for r in listings.process_listings(spark, sf0001).select("id").collect()} <= refreshed


def test_refreshed_history_has_few_folders_for_many_runs(spark, sf0001, scratch):
    F.run_full_refresh(spark, sf0001, process=False, load=False, out=scratch)
    assert {f.split("=")[0] for f in os.listdir(scratch + "/raw/records") if "=" in f} == {"run_group"}
