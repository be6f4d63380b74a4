"""The contractor store: upserts, dimensions, links, listings and statistics.

The store is eight tables (contractors, two dimensions, two bridges,
insights and two insight child tables).  Loading a processed batch is a
set of joins: a full outer join for the upsert, anti joins for new
dimension names and for untouched links.  Dimension tables are small by
nature but are never assumed to fit anywhere: every join here is planned
by Spark, and adaptive execution turns the small sides into broadcasts at
run time once their real size is known.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.functions.keys import next_id, with_dense_index
from leadsmith.sources.workspace import shared_root

DATA_COLUMNS = (
    "name", "rating", "address", "phone", "website", "description", "source", "zip_code",
    "city", "state", "processed_date", "data_quality_score", "years_in_business",
    "estimated_size", "high_value_prospect",
)
CONTRACTOR_COLUMNS = ("id", *DATA_COLUMNS, "created_at", "updated_at")

# Declared types of the eight store tables.
TABLE_SCHEMAS = {
    "contractors": (
        "id string not null, name string not null, rating double, address string, phone string, "
        "website string, description string, source string, zip_code string, city string, "
        "state string, processed_date timestamp, data_quality_score double, years_in_business int, "
        "estimated_size string, high_value_prospect boolean not null, created_at timestamp not null, "
        "updated_at timestamp not null"
    ),
    "certifications": "id bigint not null, name string not null",
    "contractor_certifications": "contractor_id string not null, certification_id bigint not null",
    "services": "id bigint not null, name string not null",
    "contractor_services": "contractor_id string not null, service_id bigint not null",
    "insights": (
        "id bigint not null, contractor_id string not null, summary string, "
        "engagement_strategy string, contact_priority int, generated_at timestamp not null"
    ),
    "selling_points": "insight_id bigint not null, pos int not null, point string not null",
    "recommended_products": "insight_id bigint not null, pos int not null, product string not null",
}


# --- the batch --------------------------------------------------------------

def batch_problem(batch: DataFrame) -> Column:
    """Why a processed row cannot be loaded, or NULL when it can."""
    return (
        F.when(F.col("name").isNull(), "null_name")
        .when(F.exists(F.coalesce(F.col("certifications"), F.array()), lambda e: e.isNull()),
              "null_certification")
        .when(F.exists(F.coalesce(F.col("services"), F.array()), lambda e: e.isNull()), "null_service")
    )


def split_reason(processed: DataFrame) -> DataFrame:
    """The rows with ``reason``: why the store cannot take them, NULL when it can."""
    return processed.withColumn("reason", batch_problem(processed))


def split_batch(processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reason``)."""
    judged = split_reason(processed)
    return judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull())


def loadable(batch: DataFrame) -> DataFrame:
    """Rows with a non-empty id; when an id repeats, the last row by ``(run_id, seq)`` wins."""
    with_id = batch.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    last = Window.partitionBy("id").orderBy(F.desc("run_id"), F.desc("seq"))
    return with_id.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").drop("_rn")


# --- contractors ------------------------------------------------------------

def upsert_contractors(old: DataFrame, batch: DataFrame, run_ts: Column,
                       version_col: str | None = None) -> DataFrame:
    """New contractor table: batch rows overwrite all data columns, the rest stay.

    The choice is made by "a batch row exists", never by ``coalesce``, so a
    NULL in the batch overwrites an old value.  With ``version_col`` both
    sides carry that column, a batch row wins only when its value is not
    older than the stored one, and the output keeps the column.
    """
    extra = [version_col] if version_col else []
    b = batch.select(
        "id", *[F.col(c).alias("_b_" + c) for c in (*DATA_COLUMNS, *extra)], F.lit(True).alias("_in_batch"),
    )
    j = old.select(*CONTRACTOR_COLUMNS, *extra).join(b, "id", "full")
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    if version_col:
        in_b = in_b & (F.col(version_col).isNull() | (F.col("_b_" + version_col) >= F.col(version_col)))
    ts = run_ts.cast("timestamp")
    data = []
    for c in (*DATA_COLUMNS, *extra):
        value = F.when(in_b, F.col("_b_" + c)).otherwise(F.col(c))
        if c == "high_value_prospect":
            value = F.when(in_b, F.coalesce(F.col("_b_" + c), F.lit(False))).otherwise(F.col(c))
        data.append(value.alias(c))
    return j.select(
        "id", *data,
        F.coalesce(F.col("created_at"), ts).alias("created_at"),
        F.when(in_b, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*CONTRACTOR_COLUMNS, *extra)


# --- dimensions and links ---------------------------------------------------

def batch_names(batch: DataFrame, list_col: str) -> DataFrame:
    """``(contractor_id, name)`` for every distinct element of the batch lists."""
    return batch.select(F.col("id").alias("contractor_id"), F.explode(list_col).alias("name")).distinct()


def extend_dimension(dim: DataFrame, names: DataFrame) -> DataFrame:
    """Old dimension rows plus one row per unseen name, with fresh ids."""
    fresh = names.select("name").distinct().join(dim.select("name"), "name", "left_anti")
    start = next_id(dim)
    new_rows = with_dense_index(fresh, ["name"]).select((start + F.col("_n")).alias("id"), "name")
    return dim.select("id", "name").unionByName(new_rows)


def last_nonempty_lists(batch: DataFrame, list_col: str) -> DataFrame:
    """``(id, list_col)``: per id, the list of its last row whose list is non-empty."""
    last = Window.partitionBy("id").orderBy(F.desc("run_id"), F.desc("seq"))
    nonempty = batch.filter(F.col("id").isNotNull() & (F.col("id") != "") & (F.size(list_col) > 0))
    return nonempty.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").select("id", list_col)


def replace_links(old_links: DataFrame, dim: DataFrame, batch: DataFrame, list_col: str,
                  id_col: str) -> DataFrame:
    """Links as ``(contractor_id, <id_col>)``: a non-empty batch list replaces the old links.

    When an id repeats in the batch, its last non-empty list counts; an
    empty or NULL list leaves the old links in place.  ``dim`` must
    already hold every batch name (see :func:`extend_dimension`).
    """
    lists = last_nonempty_lists(batch, list_col)
    touched = lists.select(F.col("id").alias("contractor_id"))
    new = batch_names(lists, list_col).join(
        dim.select(F.col("id").alias(id_col), "name"), "name"
    ).select("contractor_id", id_col)
    kept = old_links.join(touched, "contractor_id", "left_anti").select("contractor_id", id_col)
    return kept.unionByName(new).distinct()


def named_links(links: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Links with the dimension name instead of the id; unknown ids are dropped."""
    return links.join(dim.select(F.col("id").alias(id_col), F.col("name").alias(name_col)), id_col) \
        .select("contractor_id", name_col).distinct()


# --- reading the store ------------------------------------------------------

def nest_names(contractors: DataFrame, links: DataFrame, dim: DataFrame, id_col: str,
               out_col: str) -> DataFrame:
    """``(id, out_col)``: each contractor's sorted, distinct linked names; ``[]`` if none.

    Names are gathered per contractor with a partial aggregate (the
    per-contractor list is bounded by the dimension size), then left-joined
    to the contractors.
    """
    names = links.join(dim.select(F.col("id").alias(id_col), "name"), id_col).groupBy("contractor_id").agg(
        F.sort_array(F.collect_set("name")).alias(out_col)
    )
    return contractors.select("id").join(
        names.withColumnRenamed("contractor_id", "id"), "id", "left"
    ).select("id", F.coalesce(F.col(out_col), F.array().cast("array<string>")).alias(out_col))


#: Largest page whose ids are sent to every task.
BROADCAST_PAGE = 10_000


def listing_order() -> list[Column]:
    return [F.desc_nulls_last("data_quality_score"), F.asc_nulls_last("name"), F.asc("id")]


def list_contractors(contractors: DataFrame, cert_links: DataFrame, certs: DataFrame,
                     service_links: DataFrame, services: DataFrame, limit: int | None = 100,
                     offset: int = 0, high_value_only: bool = False) -> DataFrame:
    """One page of contractors by quality, name and id, with nested names.

    The first page is a top-k (``TakeOrderedAndProject``); later and unbounded
    ones take their positions from a range-partitioned sort, so no task gets
    the rows before the page.  The page is found once and kept as a
    checkpoint; only its own links are then gathered.
    """
    rows = contractors.filter(F.col("high_value_prospect")) if high_value_only else contractors
    if limit is not None and not offset:
        page = rows.orderBy(*listing_order()).limit(limit).withColumn(
            "position", F.row_number().over(Window.orderBy(*listing_order())).cast("long"))
    else:
        page = positioned(rows, listing_order()).filter(F.col("position") > offset)
        if limit is not None:
            page = page.filter(F.col("position") <= offset + limit)
    shared_root(rows.sparkSession)
    page = page.checkpoint()
    ids = page.select(F.col("id").alias("contractor_id"))
    ids = F.broadcast(ids) if limit is not None and limit <= BROADCAST_PAGE else ids
    certs_n = nest_names(page, cert_links.join(ids, "contractor_id", "left_semi"), certs, "certification_id", "certifications")
    services_n = nest_names(page, service_links.join(ids, "contractor_id", "left_semi"), services, "service_id", "services")
    return page.join(certs_n, "id").join(services_n, "id").select(
        *CONTRACTOR_COLUMNS, "certifications", "services", "position",
    )


def positioned(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Every row with its 1-based ``position`` in an order, without a one-task window.

    Rows are range-partitioned and sorted by the order, then
    checkpointed, so that both reads behind the numbering (partition
    counts and rows) see the same partitions; rows are numbered inside
    each partition and shifted by the counts of the partitions before them.
    """
    shared_root(rows.sparkSession)  # makes sure a checkpoint folder is set
    sorted_rows = rows.orderBy(*order).checkpoint()
    return with_dense_index(sorted_rows, order).withColumn("position", F.col("_n") + 1).drop("_n")


# --- statistics -------------------------------------------------------------

def _size_label() -> Column:
    return F.when(F.col("estimated_size").isNull() | (F.col("estimated_size") == ""), "Unknown") \
        .otherwise(F.col("estimated_size"))


def statistics(contractors: DataFrame, insights: DataFrame) -> DataFrame:
    """One row summarising the store, from one grouped pass over each table.

    Contractors are grouped by size label (partial and final aggregates);
    the totals, the mean rating and the size histogram all come from that
    small grouped result.  Insights are grouped by priority label the same
    way and joined in as scalar subqueries.
    """
    by_size = contractors.groupBy(_size_label().alias("k")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("high_value_prospect")).alias("hv"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    empty_map = F.create_map().cast("map<string,bigint>")
    c = by_size.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_contractors"),
        F.coalesce(F.sum("hv"), F.lit(0)).cast("long").alias("high_value_prospects"),
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("k", "n"))), empty_map).alias("company_sizes"),
        (F.sum("rating_sum") / F.sum("rated")).alias("average_rating"),
    )
    by_priority = insights.groupBy(
        F.coalesce(F.col("contact_priority").cast("string"), F.lit("Unknown")).alias("k")
    ).agg(F.count("*").alias("n"))
    i = by_priority.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_insights"),
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("k", "n"))), empty_map).alias("contact_priorities"),
    )
    summary = i.select(F.struct("total_insights", "contact_priorities")).scalar()
    return c.select(
        "total_contractors", "high_value_prospects", "company_sizes", "average_rating",
        summary["total_insights"].alias("total_insights"),
        summary["contact_priorities"].alias("contact_priorities"),
    )


def prospect_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Contractors whose prospect status a load changed.

    ``change`` is ``new`` for an id that arrived as a prospect, ``gained``
    for an existing contractor that became one and ``lost`` for one that
    stopped being one.  One equi-join on ``id``; unchanged rows drop out.
    """
    o = old.select("id", F.col("high_value_prospect").alias("was_prospect"))
    n = new.select("id", "name", F.col("high_value_prospect").alias("is_prospect"))
    j = n.join(o, "id", "left")
    change = (
        F.when(F.col("was_prospect").isNull() & F.col("is_prospect"), "new")
        .when(~F.col("was_prospect") & F.col("is_prospect"), "gained")
        .when(F.col("was_prospect") & ~F.col("is_prospect"), "lost")
    )
    return j.select("id", "name", "was_prospect", "is_prospect", change.alias("change")).filter(
        F.col("change").isNotNull())


def delisted(contractors: DataFrame, listed: DataFrame, runs: DataFrame) -> DataFrame:
    """Contractors that some run listed, but the newest run of no search does.

    ``listed`` has distinct ``run_id, id``; ``runs`` has ``run_id, zip_code,
    distance, scraped_at``.  A search is a ZIP code and distance; runs that
    listed nothing don't count.  ``missed_runs`` counts the runs since a
    contractor's last one, of the searches that ever listed it.

    Runs are numbered within their search, over one row per run.  How many
    came after a given run is looked up once for each search and last run,
    not for each contractor.
    """
    search = ["zip_code", "distance"]
    # A run without a time comes before all others.
    when = F.struct(F.coalesce(F.unix_micros("scraped_at"), F.lit(-2**63).cast("long")).alias("at"), "run_id")
    counted = runs.join(listed.select("run_id").distinct(), "run_id", "left_semi").select("run_id", *search, "scraped_at", when.alias("when"))
    newest = counted.groupBy(*search).agg(F.max("when").alias("when")).select("when.run_id").distinct().withColumn("newest", F.lit(True))
    seen = listed.join(contractors.select("id"), "id", "left_semi").join(counted, "run_id").join(newest, "run_id", "left")
    gone = seen.groupBy("id").agg(F.max("when").alias("last"), F.max("newest").alias("newest")).where("newest is null").select("id", "last")
    of_search = seen.select("id", *search).distinct().join(gone, "id")
    # The last runs stand among the runs of each search, each before the run of the same time; runs from the end up to there came later.
    asked = of_search.select(*search, F.col("last").alias("when")).distinct().withColumn("run", F.lit(0))
    later = Window.partitionBy(*search).orderBy(F.desc("when"), "run").rowsBetween(Window.unboundedPreceding, -1)
    missed = counted.select(*search, "when", F.lit(1).alias("run")).unionByName(asked).withColumn(
        "missed", F.coalesce(F.sum("run").over(later), F.lit(0))).where("run = 0").select(*search, F.col("when").alias("last"), "missed")
    totals = of_search.join(missed, [*search, "last"]).groupBy("id", "last").agg(F.sum("missed").cast("long").alias("missed_runs"))
    times = counted.select(F.col("run_id").alias("last_run_id"), F.col("scraped_at").alias("last_listed_at"))
    return totals.withColumn("last_run_id", F.col("last.run_id")).join(times, "last_run_id").join(
        contractors.select("id", "name"), "id").select("id", "name", "last_run_id", "last_listed_at", "missed_runs")


def without_contractors(tables: Mapping[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """The store tables without the contractors in ``gone`` (``id``) and without rows that then refer to nothing.

    That holds for rows that referred to nothing before, too.  The
    dimensions stay as they are and aren't returned.
    """
    kept = {"contractors": tables["contractors"].join(gone.select("id"), "id", "left_anti").select(tables["contractors"].columns)}

    def referring(rows: DataFrame, key: str, to: DataFrame) -> DataFrame:
        return rows.join(to.select(F.col("id").alias(key)), key, "left_semi").select(rows.columns)

    for name, key, dim in (("contractor_certifications", "certification_id", "certifications"), ("contractor_services", "service_id", "services")):
        kept[name] = referring(referring(tables[name], key, tables[dim]), "contractor_id", kept["contractors"])
    kept["insights"] = referring(tables["insights"], "contractor_id", kept["contractors"])
    for name in ("selling_points", "recommended_products"):
        if name in tables:
            kept[name] = referring(tables[name], "insight_id", kept["insights"])
    return kept


def removed_rows(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Per contractor that lost a row between two states of the store: what it lost in which table."""
    tables = {"contractors": "closed", "contractor_certifications": "certification_links", "contractor_services": "service_links",
              "insights": "insights"}
    counted = None
    for name, out in tables.items():
        key = "id" if name == "contractors" else "contractor_id"
        for state, sign in ((old, 1), (new, -1)):
            rows = state[name].select(F.col(key).alias("contractor_id"), *[F.lit(sign if c == out else 0).alias(c) for c in tables.values()])
            counted = rows if counted is None else counted.unionByName(rows)
    lost = counted.groupBy("contractor_id").agg(*[F.sum(c).alias(c) for c in tables.values()])
    return lost.where(" or ".join(f"{c} > 0" for c in tables.values())).withColumn("closed", F.col("closed") > 0)


def processed_form(contractors: DataFrame, cert_links: DataFrame, certs: DataFrame, service_links: DataFrame,
                   services: DataFrame) -> DataFrame:
    """Every stored contractor as the listing job would have written it, with its names nested."""
    nested = contractors.join(nest_names(contractors, cert_links, certs, "certification_id", "certifications"), "id").join(
        nest_names(contractors, service_links, services, "service_id", "services"), "id")
    return nested.select("id", "name", "rating", "address", "phone", "certifications", "description", "website", "source", "zip_code", "city",
                         "state", "processed_date", "data_quality_score", "years_in_business", "estimated_size", "services",
                         "high_value_prospect")


def zip_summary(contractors: DataFrame, insights: DataFrame) -> DataFrame:
    """Per ZIP code: contractors, prospects, mean rating and insight count.

    Insights are first counted per contractor (a partial aggregate, so a
    contractor with very many briefs ships one row per task), then joined
    to the contractors and summed per ZIP code.
    """
    per_contractor = insights.groupBy("contractor_id").agg(F.count("*").alias("_briefs"))
    joined = contractors.join(per_contractor.withColumnRenamed("contractor_id", "id"), "id", "left")
    return joined.groupBy("zip_code").agg(
        F.count("*").alias("contractors"),
        F.count_if(F.col("high_value_prospect")).alias("prospects"),
        F.avg("rating").alias("average_rating"),
        F.coalesce(F.sum("_briefs"), F.lit(0)).cast("long").alias("insights"),
    )


def insight_coverage(contractors: DataFrame, insights: DataFrame) -> DataFrame:
    """Per size label: contractors and prospects, and how many of each have a brief.

    Briefed ids are made distinct first (a partial aggregate), so a
    contractor with many briefs cannot skew the join.  Sizes are labelled
    as in the statistics report (NULL and ``''`` count as ``Unknown``).
    """
    briefed = insights.select(F.col("contractor_id").alias("id")).distinct().withColumn("_briefed", F.lit(True))
    j = contractors.join(briefed, "id", "left").select(
        _size_label().alias("estimated_size"), F.col("high_value_prospect"),
        F.coalesce(F.col("_briefed"), F.lit(False)).alias("briefed"),
    )
    return j.groupBy("estimated_size").agg(
        F.count("*").alias("contractors"),
        F.count_if("briefed").alias("briefed_contractors"),
        F.count_if("high_value_prospect").alias("prospects"),
        F.count_if(F.col("high_value_prospect") & F.col("briefed")).alias("briefed_prospects"),
    )


def same_firm_groups(contractors: DataFrame, keys: tuple[str, ...] = ("phone", "website")) -> DataFrame:
    """Contractors that share a phone number or website under different ids.

    One row per ``(key, value, id)`` whose value is held by two or more
    ids, with the group's size.  Groups are counted with a partial
    aggregate and joined back by value; no group is ever collected into
    one row, so a value shared by a large share of the table costs no more
    than any other.
    """
    pairs = None
    for k in keys:
        part = contractors.filter(F.col(k).isNotNull()).select(
            F.lit(k).alias("key"), F.col(k).alias("value"), "id")
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.distinct()
    shared = pairs.groupBy("key", "value").agg(F.count("*").alias("ids")).filter(F.col("ids") >= 2)
    return pairs.join(shared, ["key", "value"]).select("key", "value", "id", "ids")
