"""Insight jobs: prompts, model calls, parsing and the insight tables.

``model_responses`` holds one row per stored model call.  The jobs here
split failed calls from usable answers, route and parse the answers,
append the accepted briefs (and their selling points and recommended
products) to the insight tables, and build and send prompts for the
stored contractors that still lack an answer.

Answers are always written before they are parsed, and the insight
tables are append-only: each import publishes a new version that holds
only its own rows, so importing never rewrites earlier rows and a failed
import leaves no visible rows behind.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.keys import next_id, with_dense_index
from leadsmith.functions.rows import keep_where
from leadsmith.operators import envelopes as V
from leadsmith.operators import inference as M
from leadsmith.operators import insights as I
from leadsmith.operators import store as S
from leadsmith.plans.common import AS_OF, output_root, run_time, sub
from leadsmith.plans.envelopes import saved_elements
from leadsmith.sources import store
from leadsmith.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_responses", spread_out=True)


def split_failures(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Usable answers versus failed calls; failed calls go to a rejects table."""
    root = output_root(spark, "split_failures", out)
    responses = _responses(spark, data_dir)
    responses.filter(~I.usable(F.col("error"), F.col("response"))).write.mode("overwrite").parquet(
        sub(root, "rejects"))
    return I.split_failures(responses)


def parse_json_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_json_insights(_responses(spark, data_dir))


def parse_text_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_text_insights(I.route_responses(_responses(spark, data_dir))).select(*I.BRIEF_COLUMNS)


def judged_candidates(responses: DataFrame) -> DataFrame:
    """Every JSON or recovered brief with ``reason`` (NULL when it is accepted)."""
    return I.judge_candidates(I.candidates(I.route_responses(responses)))


def accepted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Briefs the import accepts (parsed once per answer: see :func:`keep_where`)."""
    return keep_where(judged_candidates(_responses(spark, data_dir)), F.col("reason").isNull())


def selling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.child_rows(accepted_candidates(spark, data_dir), "_points", "point")


def recommended_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.child_rows(accepted_candidates(spark, data_dir), "_products", "product")


def import_candidates(spark: SparkSession, judged: DataFrame, root: str, base_insights: DataFrame, run_ts,
                      keys: tuple[str, ...] = ("response_id",), version: str | None = None,
                      also: Callable[[DataFrame], Mapping[str, DataFrame]] = lambda accepted: {}) -> tuple[str, DataFrame]:
    """Append the candidates without a ``reason`` to the insight tables below ``root``; the others are kept.

    New insight ids continue after the largest id in ``base_insights`` and
    in earlier imports below ``root``.  The tables that ``also`` makes of the
    accepted rows are published with them, in the same version.  Returns the
    published version and the accepted rows with their ``keys`` and lists.
    """
    version = version or store.new_version()
    # Candidates are parsed once and written; rejects and ids are taken from the written rows.
    judged_path = sub(root, "staging", version, "candidates")
    judged.write.mode("overwrite").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        sub(root, "rejects", "version=" + version))
    earlier = store.read_appended(spark, root, "insights", S.TABLE_SCHEMAS["insights"])
    existing = base_insights.select("id").unionByName(earlier.select("id"))
    accepted = with_dense_index(judged.filter(F.col("reason").isNull()), list(keys))
    rows = I.insight_rows(accepted, next_id(existing), run_ts, keys)
    staged_path = sub(root, "staging", version, "accepted")
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    store.publish(spark, root, {
        "selling_points": staged.select(F.col("id").alias("insight_id"), F.posexplode("_points").alias("pos", "point")),
        "recommended_products": staged.select(
            F.col("id").alias("insight_id"), F.posexplode("_products").alias("pos", "product")),
        "insights": staged.select("id", "contractor_id", "summary", "engagement_strategy", "contact_priority",
                                  "generated_at"),
        **also(staged),
    }, version=version)
    return version, staged


def run_insight_import(spark: SparkSession, responses: DataFrame, root: str, base_insights: DataFrame,
                       run_ts, batches: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Import the briefs of model answers (see :func:`import_candidates`).

    ``batches`` (a ``batch_id`` column) is published with them as the answer batches this import covers.
    """
    version, accepted = import_candidates(spark, judged_candidates(responses), root, base_insights, run_ts,
                                          also=lambda _: {} if batches is None else {"imported_batches": batches})
    return version, accepted.drop("_points", "_products")


def import_insights(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                    out: str | None = None) -> DataFrame:
    """Append every valid brief of ``model_responses`` to the insight tables."""
    root = output_root(spark, "insight_store", out)
    _, accepted = run_insight_import(
        spark, _responses(spark, data_dir), root, read_table(spark, data_dir, "insights"), run_time(run_ts),
    )
    return accepted


def import_saved_insights(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF, out: str | None = None) -> DataFrame:
    """Append the valid briefs of saved insight files to the insight tables.

    Each brief is judged alone; the rejected ones are kept with their reason
    and text, and files that aren't valid JSON in ``rejected_files``.
    """
    root = output_root(spark, "saved_insights", out)
    parsed = saved_elements(spark, data_dir, "insights", root)
    _, accepted = import_candidates(spark, V.insight_candidates(parsed), root, read_table(spark, data_dir, "insights"),
                                    run_time(run_ts), keys=("file_id", "seq"))
    return accepted.select("file_id", "seq", "id", "contractor_id", "summary", F.col("_points").alias("selling_points"),
                           F.col("_products").alias("recommended_products"), "engagement_strategy", "contact_priority", "generated_at")


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prospect with its contact details and newest brief, the most urgent first."""
    briefs = I.newest_briefs(_responses(spark, data_dir)).drop("requested_at", "briefs").withColumnRenamed("contractor_id", "id")
    prospects = read_table(spark, data_dir, "contractors").filter("high_value_prospect").select(
        "id", "name", "phone", "website", "city", "state", "rating", "data_quality_score")
    return S.positioned(prospects.join(briefs, "id", "left"), [*I.outreach_order(), *S.listing_order()]).select(
        "position", "id", "name", "phone", "website", "city", "state", "rating", "response_id", "contact_priority", "summary",
        "selling_points", "recommended_products", "engagement_strategy")


# --- prompts and calls ------------------------------------------------------------

def prompt_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    contractors = read_table(spark, data_dir, "contractors")
    certs = S.nest_names(contractors, read_table(spark, data_dir, "contractor_certifications"),
                         read_table(spark, data_dir, "certifications"), "certification_id", "certifications")
    services = S.nest_names(contractors, read_table(spark, data_dir, "contractor_services"),
                            read_table(spark, data_dir, "services"), "service_id", "services")
    return I.prompt_fields(contractors, certs, services)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompt_fields(spark, data_dir)


def prompt_tokens(spark: SparkSession, data_dir: str,
                  tokenizer_factory: Callable | None = None) -> DataFrame:
    """Token count of each contractor's prompt, with the given tokenizer.

    Without a ``tokenizer_factory`` words and punctuation marks are counted in the JVM.
    """
    prompts = I.render_prompt(prompt_fields(spark, data_dir))
    return M.token_counts(prompts, tokenizer_factory).select("id", "prompt_hash", "tokens")


def unanswered(contractors: DataFrame, responses: DataFrame) -> DataFrame:
    """Contractors without any usable stored answer.

    Answered ids are made distinct first (a partial aggregate), so a
    contractor with very many answers cannot skew the anti join.
    """
    answered = responses.filter(I.usable(F.col("error"), F.col("response"))).select(
        F.col("contractor_id").alias("id")).distinct()
    return contractors.select("id").join(answered, "id", "left_anti")


def stale_prospects(spark: SparkSession, data_dir: str, max_age_days: int = 90,
                    as_of: str | None = AS_OF) -> DataFrame:
    """High-value prospects with no usable answer newer than ``max_age_days`` before ``as_of``."""
    return I.stale_prospects(read_table(spark, data_dir, "contractors"), _responses(spark, data_dir),
                             run_time(as_of), max_age_days)


def resume_insight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return unanswered(read_table(spark, data_dir, "contractors"), _responses(spark, data_dir))


# The offline stand-in needs no pacing; a real client keeps CallPolicy's defaults.
PROMPTS_PER_ROUND = 10_000
#: Each round costs several jobs, so many prompts are dealt to this many larger rounds.
MOST_ROUNDS = 20
DRY_RUN_POLICY = M.CallPolicy(pause_seconds=0.0, min_wait_seconds=0.0, max_wait_seconds=0.0)


def round_count(prompts: int, per_round: int | None = None) -> int:
    """Rounds in which so many prompts are answered (see :func:`write_answers`)."""
    rounds = max(1, -(-prompts // (per_round or PROMPTS_PER_ROUND)))
    return rounds if per_round else min(rounds, MOST_ROUNDS)


def write_answers(spark: SparkSession, prompts: DataFrame, root: str, client_factory: Callable,
                  policy: M.CallPolicy, partitions: int | None, per_round: int | None = None,
                  after_round: Callable[[], None] | None = None) -> DataFrame:
    """Call the model for every prompt and append the answers to ``<root>/responses``.

    The prompts are stored once, by round, and answered in rounds of about
    ``per_round``; by default of ``PROMPTS_PER_ROUND``, or of a twentieth of all
    if that is more.  A round's answers are stored when it ends, under a
    ``batch_id`` of their own, and ``after_round`` is called; so a job that
    fails loses one round at most.  The returned frame reads back only the
    answers of this call.
    """
    job = store.new_version()
    stored = sub(root, "prompts", job)
    rounds = round_count(prompts.count(), per_round)
    prompts = prompts.withColumn("round", F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int"))
    prompts.write.partitionBy("round").parquet(stored)
    prompts = spark.read.schema(prompts.schema).parquet(stored)
    for i in range(rounds):
        own = prompts.filter(F.col("round") == i)
        answers = M.call_model(own, client_factory, policy, partitions).withColumn("batch_id", F.lit(f"{job}-{i:06d}"))
        answers.write.mode("append").partitionBy("batch_id").parquet(sub(root, "responses"))
        if after_round:
            after_round()
    return spark.read.parquet(sub(root, "responses")).filter(F.col("batch_id").startswith(job))


def batch_inference(spark: SparkSession, data_dir: str, client_factory: Callable = M.DryRunClient,
                    policy: M.CallPolicy = DRY_RUN_POLICY, partitions: int | None = None,
                    out: str | None = None) -> DataFrame:
    """Call the model once per stored contractor's prompt and store the answers."""
    root = output_root(spark, "insight_calls", out)
    prompts = I.render_prompt(prompt_fields(spark, data_dir))
    return write_answers(spark, prompts, root, client_factory, policy, partitions)


def stored_answers(spark: SparkSession, root: str) -> DataFrame | None:
    """Every answer appended below ``root`` by earlier calls, or None."""
    return store.try_read_parquet(spark, sub(root, "responses"))


def generate_insights(spark: SparkSession, data_dir: str, client_factory: Callable = M.DryRunClient,
                      policy: M.CallPolicy = DRY_RUN_POLICY, partitions: int | None = None,
                      run_ts: str | None = AS_OF, out: str | None = None,
                      per_round: int | None = None) -> DataFrame:
    """Briefs for every stored contractor that has no usable answer yet.

    Renders prompts and skips contractors answered in ``model_responses``
    or, for the same prompt, by an earlier run below ``out``; calls the
    model for the rest.  After each round its answers are stored and their
    briefs imported, so a run stopped at any point leaves the briefs of the
    rounds before, and resumes with the same ``out`` without calling the
    model again for a stored answer or importing one twice.  Returns the
    insight rows imported by this run.
    """
    root = output_root(spark, "generate_insights", out)
    insight_root = sub(root, "store")
    before = store.read_appended(spark, insight_root, "insights", S.TABLE_SCHEMAS["insights"]).agg(F.max("id")).first()[0]
    pending = unanswered(read_table(spark, data_dir, "contractors"), _responses(spark, data_dir))
    prompts = I.render_prompt(prompt_fields(spark, data_dir)).join(pending, "id", "left_semi")
    earlier = stored_answers(spark, root)
    if earlier is not None:
        # Briefs of answers that an earlier run stored but did not get to import.
        import_stored_answers(spark, root, read_table(spark, data_dir, "insights"), run_time(run_ts))
        done = earlier.filter(I.usable(F.col("error"), F.col("response"))).select(
            F.col("contractor_id").alias("id"), "prompt_hash").distinct()
        prompts = prompts.join(done, ["id", "prompt_hash"], "left_anti")
    write_answers(spark, prompts, root, client_factory, policy, partitions, per_round, lambda: import_stored_answers(
        spark, root, read_table(spark, data_dir, "insights"), run_time(run_ts)))
    imported = store.read_appended(spark, insight_root, "insights", S.TABLE_SCHEMAS["insights"])
    return imported.filter(F.col("id") > F.lit(before if before is not None else -1))


def import_stored_answers(spark: SparkSession, root: str, base_insights: DataFrame, run_ts) -> None:
    """Import the briefs of every stored answer batch below ``root`` that is not imported yet, exactly once.

    A batch is named as imported by the same store version that publishes its briefs.
    """
    insight_root = sub(root, "store")
    imported = store.read_appended(spark, insight_root, "imported_batches", "batch_id string")
    stored = stored_answers(spark, root)
    batches = stored.select("batch_id").distinct().join(imported, "batch_id", "left_anti")
    # One name per round; as a list they let Spark read the new batches alone.
    names = [r[0] for r in batches.collect()]
    if not names:
        return
    fresh, batches = stored.filter(F.col("batch_id").isin(names)), spark.createDataFrame([(n,) for n in names], "batch_id string")
    as_responses = fresh.select(
        F.xxhash64("contractor_id", "prompt_hash", "batch_id").alias("response_id"),
        "contractor_id", "response", "error", "batch_id",
    )
    run_insight_import(spark, as_responses, insight_root, base_insights, run_ts, batches=batches)


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw page markup and raw model answers, keyed by page and by response."""
    pages = read_table(spark, data_dir, "listing_pages").filter(F.col("html").isNotNull()).select(
        "run_id", "page_num", "html").dropDuplicates(["run_id", "page_num"])
    page_rows = pages.select(
        F.lit("page").alias("kind"),
        F.concat_ws("/", F.col("run_id").cast("string"), F.col("page_num").cast("string")).alias("item_key"),
        F.col("html").alias("payload"),
    )
    response_rows = _responses(spark, data_dir).filter(F.col("response").isNotNull()).select(
        F.lit("response").alias("kind"), F.col("response_id").cast("string").alias("item_key"),
        F.col("response").alias("payload"),
    )
    return page_rows.unionByName(response_rows)


# Usable answers versus failed calls, stated in SQL.
CALL_OUTCOMES_SQL = """
SELECT response_id, error IS NULL AND response IS NOT NULL AS ok, error, attempts
FROM model_responses
"""

# Stored contractors without any usable answer, stated in SQL.
UNANSWERED_CONTRACTORS_SQL = """
SELECT c.id
FROM contractors c
WHERE NOT EXISTS (
  SELECT 1 FROM model_responses r
  WHERE r.contractor_id = c.id AND r.error IS NULL AND r.response IS NOT NULL)
"""

# Raw page markup and raw answers keyed by page and by response, stated in SQL.
ARCHIVED_PAYLOADS_SQL = """
SELECT 'page' AS kind, CAST(run_id AS VARCHAR) || '/' || CAST(page_num AS VARCHAR) AS item_key, html AS payload
FROM (SELECT DISTINCT run_id, page_num, html FROM listing_pages WHERE html IS NOT NULL)
UNION ALL
SELECT 'response', CAST(response_id AS VARCHAR), response FROM model_responses WHERE response IS NOT NULL
"""

# The seven rendered prompt values of every stored contractor, stated in SQL.
PROMPT_VALUES_SQL = """
WITH certs AS (
  SELECT c.id, list_sort(list_distinct(list(d.name) FILTER (WHERE d.name IS NOT NULL))) AS names
  FROM contractors c
  LEFT JOIN contractor_certifications l ON l.contractor_id = c.id
  LEFT JOIN certifications d ON d.id = l.certification_id
  GROUP BY c.id),
svcs AS (
  SELECT c.id, list_sort(list_distinct(list(d.name) FILTER (WHERE d.name IS NOT NULL))) AS names
  FROM contractors c
  LEFT JOIN contractor_services l ON l.contractor_id = c.id
  LEFT JOIN services d ON d.id = l.service_id
  GROUP BY c.id)
SELECT k.id,
       coalesce(k.name, 'None') AS name_text,
       CASE WHEN k.rating IS NULL THEN 'Unknown' ELSE printf('%.1f', k.rating) END AS rating_text,
       coalesce(k.description, 'None') AS description_text,
       CASE WHEN len(coalesce(c.names, [])) > 0 THEN array_to_string(c.names, ', ') ELSE 'None' END
         AS certifications_text,
       coalesce(CAST(k.years_in_business AS VARCHAR), 'None') AS years_text,
       coalesce(k.estimated_size, 'None') AS size_text,
       CASE WHEN len(coalesce(s.names, [])) > 0 THEN array_to_string(s.names, ', ') ELSE 'Unknown' END
         AS services_text
FROM contractors k JOIN certs c ON c.id = k.id JOIN svcs s ON s.id = k.id
"""
