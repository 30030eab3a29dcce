"""Silver and Gold models of the ticket feed, and reports over them.

Silver (``fact_tickets``): the landed records typed and reduced to the most
recently loaded version of each ticket. Gold: the event dimension and daily
revenue by event and category.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from tidemark.functions.literals import ntz
from tidemark.operators.aggregates import approx_distinct, approx_quantiles, daily_measures, distinct_members
from tidemark.operators.dedup import latest_per_key, surrogate_keys
from tidemark.operators.merge import drop_missing_keys, exclude_values, high_water_filter, merge_upsert
from tidemark.operators.pagination import paginate
from tidemark.operators.quality import (
    Rule,
    check_accepted_values,
    check_not_null,
    check_unique,
    contract_report,
    mark_run,
)
from tidemark.operators.records import TYPED_TICKET_COLUMNS, type_ticket_text
from tidemark.session import scratch_dir
from tidemark.sources.tables import (TableMoved, Snapshot, materialize_table, read_snapshot, read_table, replace_parts,
                                     snapshot, upsert_parts, write_snapshot)

SILVER_COLUMNS = TYPED_TICKET_COLUMNS + ["batch_id", "loaded_at"]

def newest_first():
    """Load order of ticket versions, newest first: load time, then file, then
    position (a NULL file sorts lowest); the batch id settles full ties so
    rebuilds are repeatable."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("record_pos").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
    ]

# Statuses that do not count as revenue.
NON_REVENUE_STATUSES = ["cancelled", "refunded"]

# Declared column rules of the three models; accepted values as declared.
TICKET_CATEGORIES = ["VIP", "Premium", "Standard", "General Admission"]
TICKET_STATUSES = ["confirmed", "pending", "cancelled", "refunded"]
CURRENCIES = ["USD"]
MODEL_RULES = [
    Rule("fact_tickets", "ticket_id", "not_null"),
    Rule("fact_tickets", "event_id", "not_null"),
    Rule("fact_tickets", "ticket_id", "unique"),
    Rule("fact_tickets", "category", "accepted_values", tuple(TICKET_CATEGORIES)),
    Rule("fact_tickets", "ticket_status", "accepted_values", tuple(TICKET_STATUSES)),
    Rule("fact_tickets", "currency", "accepted_values", tuple(CURRENCIES)),
    Rule("dim_events", "event_key", "not_null"),
    Rule("dim_events", "event_id", "not_null"),
    Rule("dim_events", "event_name", "not_null"),
    Rule("dim_events", "event_key", "unique"),
    Rule("dim_events", "event_id", "unique"),
    Rule("fact_revenue", "revenue_date", "not_null"),
    Rule("fact_revenue", "event_id", "not_null"),
    Rule("fact_revenue", "total_tickets", "not_null"),
    Rule("fact_revenue", "total_revenue", "not_null"),
]

DIM_BUILD_TIME = dt.datetime(2025, 11, 1)


def typed_versions(bronze: DataFrame, strict_casts: bool = True, added: Sequence[str] = ()) -> DataFrame:
    """Every keyed Bronze row with its payload typed, lineage kept, and its ``added`` fields as text."""
    typed = type_ticket_text(
        bronze.select("ticket_data", "batch_id", "loaded_at", "source_file", "record_pos"),
        "ticket_data",
        strict_casts=strict_casts,
        added=added,
    )
    return drop_missing_keys(typed, ["ticket_id"])


def added_columns(silver: DataFrame | None) -> list[str]:
    """Payload fields that this Silver has besides its usual columns."""
    return [name for name in silver.columns if name not in SILVER_COLUMNS] if silver else []


def silver_fact_tickets(bronze: DataFrame, existing: DataFrame | None = None, added: Sequence[str] = ()) -> DataFrame:
    """Typed tickets, one row per ticket_id: its most recently loaded version.

    With ``existing`` (a previous Silver), only Bronze rows loaded after its
    newest row are read, and they are upserted into it by ticket_id. A price or
    purchase time that cannot be typed fails the job. Payload fields named in ``added``,
    and those that ``existing`` has already, follow as text columns.
    """
    added = [*dict.fromkeys([*added_columns(existing), *added])]
    fresh = high_water_filter(bronze, existing, "loaded_at")
    latest = latest_per_key(typed_versions(fresh, added=added), ["ticket_id"], newest_first()).select(*SILVER_COLUMNS, *added)
    return merge_upsert(existing, latest, ["ticket_id"])


def update_silver(bronze: DataFrame, table: str, tag: str | None = None) -> Snapshot:
    """Upsert the Bronze rows loaded after Silver's newest row into the table ``table``.

    Only the parts that have such tickets are rewritten; the new snapshot shares the others
    with the one before. If another writer commits in the meantime, it starts again. Columns
    added by ``add_payload_columns`` are kept up as well.
    """
    while True:
        base = snapshot(bronze.sparkSession, table)
        silver = base.read(bronze.sparkSession) if base else None
        fresh = high_water_filter(bronze, silver, "loaded_at")
        try:
            return upsert_parts(silver_fact_tickets(fresh, added=added_columns(silver)), "ticket_id", table, base, tag)
        except TableMoved:
            continue


def update_revenue(spark: SparkSession, before: Snapshot | None, after: Snapshot, table: str) -> Snapshot:
    """Rebuild daily revenue for the days on which Silver changed between two snapshots.

    ``table`` holds the revenue that belongs to ``before``, in parts by day. Days without a
    changed ticket stay as they are, and a day that has no revenue any more is gone. Without
    ``before``, all days are built. The tag of the result is the version of ``after``.
    """
    if before is None:
        revenue = gold_fact_revenue(after.read(spark)).withColumn("_day", F.col("revenue_date"))
        return replace_parts(revenue, "_day", table, None, snapshot(spark, table), str(after.version))
    changed = [part for part, folder in after.parts.items() if before.parts.get(part) != folder]
    old, new = (state.read(spark, changed).select(*SILVER_COLUMNS) for state in (before, after))
    new = new.exceptAll(old).unionByName(old.exceptAll(new))
    day = F.to_date("purchase_timestamp")
    days = [row[0] for row in new.select(day).distinct().collect()]  # a table has few days, whatever its size
    affected = day.isin([value for value in days if value is not None])
    affected = F.coalesce(affected, F.lit(False)) | (day.isNull() if None in days else F.lit(False))
    revenue = gold_fact_revenue(after.read(spark).filter(affected)).withColumn("_day", F.col("revenue_date"))
    return replace_parts(revenue, "_day", table, days, snapshot(spark, table), str(after.version))


def gold_dim_events(silver: DataFrame, now: dt.datetime = DIM_BUILD_TIME) -> DataFrame:
    """Event dimension: distinct (event_id, event_name, venue) with a surrogate
    key in that order and the build time. Keys are renumbered on each build."""
    members = distinct_members(silver.filter(F.col("event_id").isNotNull()), ["event_id", "event_name", "venue"])
    keyed = surrogate_keys(members, ["event_id", "event_name", "venue"], "event_key")
    return keyed.select("event_key", "event_id", "event_name", "venue", ntz(now).alias("created_at"))


def revenue_tickets(silver: DataFrame) -> DataFrame:
    """Tickets that count as revenue: a non-NULL status other than cancelled or refunded."""
    return exclude_values(silver, "ticket_status", NON_REVENUE_STATUSES)


def gold_fact_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue by event and category from revenue tickets."""
    return daily_measures(
        revenue_tickets(silver), "purchase_timestamp", ["event_id", "event_name", "category"], "price"
    ).select(
        "revenue_date",
        "event_id",
        "event_name",
        "category",
        F.col("total_tickets").cast("bigint"),
        F.col("total_revenue").cast("decimal(20,2)"),
        F.col("avg_ticket_price").cast("decimal(11,2)"),
    )


def model_contract_report(spark: SparkSession, silver: DataFrame, dim: DataFrame, revenue: DataFrame) -> DataFrame:
    return contract_report(
        spark, {"fact_tickets": silver, "dim_events": dim, "fact_revenue": revenue}, MODEL_RULES
    )


# ---------------------------------------------------------------- jobs


def _stored(df: DataFrame, layer: str, name: str) -> DataFrame:
    """``df`` written as a table of its layer and read back."""
    return materialize_table(df, scratch_dir(df.sparkSession, "warehouse"), layer, name)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, stored: every field is typed once and strictly, whatever a report reads of it."""
    return _stored(silver_fact_tickets(read_table(spark, tables_dir, "raw_tickets")), "silver", "fact_tickets")


def silver_fact_tickets_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built in full from all landed records, as a new snapshot."""
    return _silver(spark, tables_dir)


def gold_fact_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, replaced in full."""
    return _stored(gold_fact_revenue(_silver(spark, tables_dir)), "gold", "fact_revenue")


def gold_dim_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event dimension, replaced in full."""
    return _stored(gold_dim_events(_silver(spark, tables_dir)), "gold", "dim_events")


def data_contract_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the declared rules. The run's status is stored beside them, where
    ``require_passed_run`` finds it before anything downstream reads the tables."""
    silver, root = _silver(spark, tables_dir), scratch_dir(spark, "contracts")
    dim, revenue = _stored(gold_dim_events(silver), "gold", "dim_events"), _stored(gold_fact_revenue(silver), "gold", "fact_revenue")
    report = materialize_table(model_contract_report(spark, silver, dim, revenue), root, "gold", "contract_report")
    mark_run(report, f"{root}/gold/run_status")
    return report


def silver_fact_tickets_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver updated incrementally: a prior snapshot built from rows loaded up
    to 2025-10-01 is upserted with the rows loaded after its newest row, and
    the merge is written as the next snapshot (never over the one it reads)."""
    bronze = read_table(spark, tables_dir, "raw_tickets")
    table = scratch_dir(spark, "silver") + "/fact_tickets"
    prior = silver_fact_tickets(bronze.filter(F.col("loaded_at") <= ntz("2025-10-01 00:00:00")))
    write_snapshot(prior, table)
    merged = silver_fact_tickets(bronze, existing=read_snapshot(spark, table))
    return spark.read.parquet(write_snapshot(merged, table))


def silver_incremental_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve incremental Silver updates at cutoffs 5, 10, ..., 60 days after
    2025-09-01, each reading only rows above the table's newest load and at
    most the cutoff; one row per step with the table's size and newest load."""
    bronze = read_table(spark, tables_dir, "raw_tickets")
    table = scratch_dir(spark, "silver-seq") + "/fact_tickets"
    start = dt.datetime(2025, 9, 1)
    steps = []
    for step in range(1, 13):
        cutoff = start + dt.timedelta(days=5 * step)
        existing = read_snapshot(spark, table)
        upto = bronze.filter(F.col("loaded_at") <= ntz(cutoff))
        path = write_snapshot(silver_fact_tickets(upto, existing=existing), table)
        stats = spark.read.parquet(path).agg(
            F.count("*").alias("tickets"), F.max("loaded_at").alias("max_loaded")
        ).first()
        steps.append((step, cutoff, stats["tickets"], stats["max_loaded"]))
    rows = spark.createDataFrame(
        [(s, c.isoformat(sep=" "), t, m.isoformat(sep=" ") if m else None) for s, c, t, m in steps],
        "step int, cutoff string, tickets bigint, max_loaded string",
    )
    return rows.select(
        "step",
        F.col("cutoff").cast("timestamp_ntz").alias("cutoff"),
        "tickets",
        F.col("max_loaded").cast("timestamp_ntz").alias("max_loaded"),
    )


def materialize_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue table written twice to the same layer and name, read back:
    exactly one copy."""
    root = scratch_dir(spark, "warehouse")
    revenue = gold_fact_revenue(_silver(spark, tables_dir))
    materialize_table(revenue, root, "gold", "fact_revenue")
    return materialize_table(revenue, root, "gold", "fact_revenue")


def daily_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and their value per purchase day and status, all statuses."""
    silver = _silver(spark, tables_dir)
    return silver.groupBy(F.to_date("purchase_timestamp").alias("purchase_date"), "ticket_status").agg(
        F.count("*").cast("bigint").alias("tickets"), F.sum("price").cast("decimal(20,2)").alias("value")
    )


def not_null_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tickets without an event_id, with the batch that delivered them."""
    return check_not_null(_silver(spark, tables_dir), "event_id").select("ticket_id", "batch_id", "loaded_at")


def unique_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that occur in more than one dimension row."""
    dim = gold_dim_events(_silver(spark, tables_dir))
    return check_unique(dim, "event_id").select("event_id", F.col("occurrences").cast("bigint"))


def accepted_value_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tickets whose category is not one of the accepted values."""
    silver = _silver(spark, tables_dir)
    return check_accepted_values(silver, "category", TICKET_CATEGORIES).select("ticket_id", "category")


def approx_distinct_attendees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct attendees per event and purchase day (HyperLogLog++)."""
    silver = _silver(spark, tables_dir)
    return silver.groupBy("event_id", F.to_date("purchase_timestamp").alias("purchase_date")).agg(
        F.count("*").cast("bigint").alias("tickets"),
        approx_distinct("attendee_email_hash", 0.01).cast("bigint").alias("attendees"),
    )


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price quartiles and 95th percentile per category."""
    priced = _silver(spark, tables_dir).filter(F.col("price").isNotNull())
    q = approx_quantiles("price", [0.25, 0.5, 0.75, 0.95])
    return priced.groupBy("category").agg(F.count("*").cast("bigint").alias("prices"), q.alias("_q")).select(
        "category",
        "prices",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


# A well-formed key: 'TKT-', eight digits of a date, '-', six or more digits.
TICKET_KEY = r"^TKT-(\d{8})-\d{6,}$"


def ticket_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose key is malformed, lacks a purchase time, or whose key date
    differs from the purchase date."""
    silver = _silver(spark, tables_dir)
    key_day = F.when(
        F.col("ticket_id").rlike(TICKET_KEY),
        F.try_to_date(F.regexp_extract("ticket_id", TICKET_KEY, 1), "yyyyMMdd"),
    )
    purchase_date = F.to_date("purchase_timestamp")
    problem = (
        F.when(key_day.isNull(), "format")
        .when(F.col("purchase_timestamp").isNull(), "no_timestamp")
        .when(key_day != purchase_date, "date_mismatch")
    )
    return silver.select("ticket_id", purchase_date.alias("purchase_date"), problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def paginate_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 (50 per page) of tickets purchased in (2025-10-01, 2025-10-02]."""
    silver = _silver(spark, tables_dir)
    return paginate(
        silver,
        "purchase_timestamp",
        dt.datetime(2025, 10, 1),
        dt.datetime(2025, 10, 2),
        [F.col("purchase_timestamp"), F.col("ticket_id")],
        page=3,
        per_page=50,
    ).select("ticket_id", "purchase_timestamp", "page_pos", "total", "total_pages", "has_more")


def late_arrivals_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: typed tickets, those purchased on an earlier day, and the
    longest purchase-to-load delay in whole seconds."""
    silver = _silver(spark, tables_dir)
    load_date = F.to_date("loaded_at")
    purchased = F.col("purchase_timestamp")
    return silver.groupBy(load_date.alias("load_date")).agg(
        F.count("*").cast("bigint").alias("tickets"),
        F.count_if(purchased.isNotNull() & (F.to_date(purchased) < F.to_date("loaded_at"))).cast("bigint").alias(
            "late_tickets"
        ),
        F.max(F.timestamp_diff("SECOND", purchased, F.col("loaded_at"))).cast("bigint").alias("max_delay_seconds"),
    )


def event_rename_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with more than one (name, venue) pair among typed tickets."""
    silver = _silver(spark, tables_dir).filter(F.col("event_id").isNotNull())
    return (
        silver.groupBy("event_id")
        .agg(
            F.count_distinct(F.struct("event_name", "venue")).cast("bigint").alias("variants"),
            F.array_sort(F.collect_set("event_name")).alias("names"),
            F.count("*").cast("bigint").alias("tickets"),
        )
        .filter(F.col("variants") > 1)
    )


def revenue_by_event_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per event over the whole period, from the daily revenue table."""
    revenue = gold_fact_revenue(_silver(spark, tables_dir))
    return revenue.groupBy("event_id").agg(
        F.sum("total_tickets").cast("bigint").alias("tickets"),
        F.sum("total_revenue").cast("decimal(30,2)").alias("revenue"),
        F.count_distinct("revenue_date").cast("bigint").alias("active_days"),
        F.min("revenue_date").alias("first_day"),
        F.max("revenue_date").alias("last_day"),
    )


def category_mix_by_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's revenue tickets per category, with their share and revenue."""
    mix = revenue_tickets(_silver(spark, tables_dir)).groupBy("event_id", "category").agg(
        F.count("*").cast("bigint").alias("tickets"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )
    # One row per (event, category): the per-event window holds a handful of rows.
    event_total = F.sum("tickets").over(Window.partitionBy("event_id"))
    return mix.select(
        "event_id", "category", "tickets", (F.col("tickets") / event_total).cast("double").alias("share"), "revenue"
    )


def revenue_restatement(bronze: DataFrame, old_cutoff: dt.datetime, new_cutoff: dt.datetime) -> DataFrame:
    """Daily revenue rows that differ between Gold built from the loads up to
    ``old_cutoff`` and Gold built from the loads up to ``new_cutoff``.

    One grouping by ticket finds both versions of every ticket (the latest
    load overall and the latest load up to the old cutoff), and one grouping
    by revenue group totals both, so Bronze is read and shuffled once.
    """
    grain = ["revenue_date", "event_id", "event_name", "category"]
    versions = typed_versions(bronze.filter(F.col("loaded_at") <= ntz(new_cutoff)))
    order = F.struct("loaded_at", "source_file", "record_pos", "batch_id")
    values = F.struct("ticket_status", "price", "purchase_timestamp", "event_id", "event_name", "category")
    was_loaded = F.col("loaded_at") <= ntz(old_cutoff)
    both = versions.groupBy("ticket_id").agg(
        F.max_by(values, order).alias("new"), F.max_by(values, F.when(was_loaded, order)).alias("old")
    )
    tagged = both.select(
        F.explode(F.array(F.struct(F.lit("old").alias("tag"), F.col("old").alias("v")),
                          F.struct(F.lit("new").alias("tag"), F.col("new").alias("v")))).alias("t")
    ).filter(F.col("t.v").isNotNull()).select("t.tag", "t.v.*")
    counted = exclude_values(tagged, "ticket_status", NON_REVENUE_STATUSES).withColumn(
        "revenue_date", F.to_date("purchase_timestamp")
    )

    def side(tag: str):
        mine = F.col("tag") == tag
        tickets = F.count_if(mine)
        return [
            F.when(tickets > 0, tickets).cast("bigint").alias(f"{tag}_tickets"),
            F.sum(F.when(mine, F.col("price"))).cast("decimal(20,2)").alias(f"{tag}_revenue"),
        ]

    groups = counted.groupBy(*grain).agg(*side("old"), *side("new"))
    changed = ~F.col("old_tickets").eqNullSafe(F.col("new_tickets")) | ~F.col("old_revenue").eqNullSafe(
        F.col("new_revenue")
    )
    return groups.filter(changed).select(*grain, "old_tickets", "new_tickets", "old_revenue", "new_revenue")


def revenue_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue rows whose tickets or revenue change when the loads of
    2025-10-10 are added to those before it."""
    bronze = read_table(spark, tables_dir, "raw_tickets")
    return revenue_restatement(bronze, dt.datetime(2025, 10, 10), dt.datetime(2025, 10, 11))
