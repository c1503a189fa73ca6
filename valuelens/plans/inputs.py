"""Ingestion, validation and data-quality jobs over the raw purchase log and register."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.functions.dates import MICROS_PER_DAY, month_start, ntz_literal, to_datetime, window_start
from valuelens.operators.joins import heavy_keys, skew_split_join
from valuelens.plans import common
from valuelens.session import fresh_dir
from valuelens.sources import customers as customer_source
from valuelens.sources import purchases as purchase_source

log = logging.getLogger(__name__)

LATE_AFTER_HOURS = 48
CHURN_HORIZON_DAYS = 180


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("txn_date"), F.col("recorded_at"))


def _is_late() -> F.Column:
    return _delay_micros() > F.lit(LATE_AFTER_HOURS * 3_600_000_000)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction log; rows with a null key are counted and left out."""
    report: dict = {}
    out = purchase_source.as_transactions(common.purchases(spark, data_dir), report=report)
    return out


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a 0/1 churn label after validating keys and labels."""
    return customer_source.labelled_customers(common.customers(spark, data_dir))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, keyed transactions and observed churn rate, as one row."""
    cust = common.customers(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg(F.col("churned").cast("double")).alias("churn_rate")
    )
    txn = common.purchases(spark, data_dir).agg(F.count("customer_id").alias("n_transactions"))
    row_c, row_t = cust.first(), txn.first()
    return spark.createDataFrame(
        [(row_c["n_customers"], row_t["n_transactions"], row_c["churn_rate"])],
        "n_customers bigint, n_transactions bigint, churn_rate double",
    )


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of the 18 months before the as-of date."""
    return purchase_source.observation_window(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)


def inactivity_labels(
    spark: SparkSession, data_dir: str, as_of: str = common.AS_OF, horizon_days: int = CHURN_HORIZON_DAYS
) -> DataFrame:
    """Buyers of the observation window, churned when they do not buy within the horizon.

    One aggregate per customer flags both periods, so no join is needed.
    """
    t = common.transactions(spark, data_dir)
    as_of_ts = to_datetime(as_of)
    start = window_start(as_of_ts, common.WINDOW_MONTHS)
    end = as_of_ts + dt.timedelta(days=horizon_days)
    d = F.col("txn_date")
    in_window = (d >= ntz_literal(start)) & (d < ntz_literal(as_of_ts))
    in_horizon = (d >= ntz_literal(as_of_ts)) & (d < ntz_literal(end))
    flags = (
        t.filter(d.isNotNull() & (d >= ntz_literal(start)) & (d < ntz_literal(end)))
        .groupBy("customer_id")
        .agg(F.max(in_window.cast("int")).alias("_w"), F.max(in_horizon.cast("int")).alias("_h"))
    )
    return flags.filter(F.col("_w") == 1).select("customer_id", (1 - F.col("_h")).cast("int").alias("churned"))


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase keys that match no customer, with their rows, spend and date range.

    Aggregated per key before the anti-join, so the join is customer-sized.
    """
    per_key = (
        common.purchases(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("amount"),
            F.min("txn_date").alias("first_txn"),
            F.max("txn_date").alias("last_txn"),
        )
    )
    keys = common.customers(spark, data_dir).select("customer_id")
    return per_key.join(keys, "customer_id", "left_anti")


def customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers with no dated purchase in the window (the model cannot score them)."""
    as_of_ts = to_datetime(common.AS_OF)
    start = window_start(as_of_ts, common.WINDOW_MONTHS)
    d = F.col("txn_date")
    scoped = common.transactions(spark, data_dir).filter(
        d.isNull() | ((d >= ntz_literal(start)) & (d < ntz_literal(as_of_ts)))
    )
    per_key = scoped.groupBy("customer_id").agg(
        F.max(d.isNotNull().cast("int")).alias("_dated"), F.max(d.isNull().cast("int")).alias("_undated")
    )
    cust = common.customers(spark, data_dir).select("customer_id", "churned")
    joined = cust.join(per_key, "customer_id", "left")
    return joined.filter(F.coalesce(F.col("_dated"), F.lit(0)) == 0).select(
        "customer_id", "churned", (F.coalesce(F.col("_undated"), F.lit(0)) == 1).alias("has_undated")
    )


DEFECTS = (
    "null_customer", "null_date", "null_amount", "negative_amount", "zero_amount", "orphan", "repeated", "late",
)


def purchase_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of the log per defect (a row may have several defects).

    Every defect is a property of a set of identical rows, so one scan and
    one aggregate over all five columns (needed anyway to count repeats)
    gives all counts: each set contributes its size to the defects it has
    and ``size - 1`` repeats.  Orphans are found by a second, per-key
    aggregate of those sets joined to the register, so the join sees one
    row per key.
    """
    raw = common.purchases(spark, data_dir)
    sets = raw.groupBy(*purchase_source.PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    flags = {
        "null_customer": F.col("customer_id").isNull(),
        "null_date": F.col("txn_date").isNull(),
        "null_amount": F.col("amount_usd").isNull(),
        "negative_amount": F.col("amount_usd") < 0,
        "zero_amount": F.col("amount_usd") == 0,
        "late": _is_late(),
    }
    per_key = sets.groupBy("customer_id").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("repeated"),
        *[F.sum(F.when(cond, F.col("c")).otherwise(0)).alias(name) for name, cond in flags.items()],
    )
    known = common.customers(spark, data_dir).select("customer_id", F.lit(True).alias("_known"))
    keyed = per_key.join(known, "customer_id", "left")
    orphan = F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.col("rows")).otherwise(0)
    totals = keyed.agg(
        F.sum("rows").alias("_total"),
        F.sum(orphan).alias("orphan"),
        *[F.sum(name).alias(name) for name in ("repeated", *flags)],
    )
    stacked = ", ".join(f"'{d}', CAST({d} AS BIGINT)" for d in DEFECTS)
    out = totals.selectExpr("_total", f"stack({len(DEFECTS)}, {stacked}) as (defect, rows)")
    return out.select(
        "defect",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("_total") > 0, F.coalesce(F.col("rows"), F.lit(0)) / F.col("_total")).cast("double").alias("share"),
    )


def deduplicate_purchases(raw: DataFrame) -> DataFrame:
    """One copy of each set of identical rows (all columns compared, nulls equal)."""
    return raw.dropDuplicates(purchase_source.PURCHASE_COLUMNS)


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated purchase log and return it."""
    out = deduplicate_purchases(common.purchases(spark, data_dir))
    path = fresh_dir(spark, "tables", "purchases_dedup")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


REJECT_REASONS = ("null_customer", "null_date", "null_amount", "orphan", "repeated")


def quarantine(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Every row with the first rejection reason that applies, or null when accepted.

    Identical rows are grouped first (map-side combined); the group's first
    copy keeps the base reason and the other copies become ``repeated``, so
    no per-row window is needed.  The orphan check joins the groups to the
    register with :func:`skew_split_join`, so a hot key (the guest account)
    is spread over many tasks.
    """
    cols = purchase_source.PURCHASE_COLUMNS
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    # Counted over the log itself, which reads and shuffles customer keys only.
    heavy = heavy_keys(raw, "customer_id")
    flagged = skew_split_join(groups, known, "customer_id", "left", heavy=heavy)
    base = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("txn_date").isNull(), F.lit("null_date"))
        .when(F.col("amount_usd").isNull(), F.lit("null_amount"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    out = flagged.withColumn("_base", base).withColumn("_copy", copies)
    reason = F.when(F.col("_base").isNotNull(), F.col("_base")).when(F.col("_copy") > 1, F.lit("repeated"))
    return out.select(*cols, reason.alias("reason"))


def purchase_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split the log into a clean purchase table and a quarantine table; log the counts per reason.

    One pass tags, counts and writes the rows, partitioned by status, so
    ``<root>/status=accepted`` and ``<root>/status=quarantined`` hold the two
    tables; readers filter on ``status`` and Spark prunes to the folder.
    Returns every row with its reason (null for accepted rows), read back
    from the written table.
    """
    rows = quarantine(common.purchases(spark, data_dir), common.customers(spark, data_dir))
    base = root or fresh_dir(spark, "tables", "purchase_quarantine")
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    tagged = rows.withColumn("status", status)
    counts = Observation()
    counted = [F.count_if(F.col("reason").isNull()).alias("accepted"), *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]]
    tagged.observe(counts, *counted).write.mode("errorifexists").partitionBy("status").parquet(base)
    written = spark.read.schema(tagged.schema).parquet(base)
    found = {("accepted", None) if name == "accepted" else ("quarantined", name): n for name, n in counts.get.items() if n}
    log.info("purchase_quarantine: %s", found)
    return written.select(*purchase_source.PURCHASE_COLUMNS, "reason")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register with canonical region and channel, and log how many labels changed."""
    raw = common.customers(spark, data_dir)
    report = customer_source.cleaning_report(raw).first().asDict()
    log.info("clean_customers: %s", report)
    cleaned = customer_source.clean_customers(raw)
    path = fresh_dir(spark, "tables", "customers_clean")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*customer_source.CUSTOMER_COLUMNS)


def monthly_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct buyers and spend per calendar month of purchase."""
    raw = common.purchases(spark, data_dir).filter(F.col("txn_date").isNotNull())
    return (
        raw.groupBy(month_start(F.col("txn_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("customer_id").alias("n_buyers"),
            F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).alias("total_amount"),
        )
        .orderBy("month")
    )


def approx_buyers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per month with a HyperLogLog++ estimate of distinct buyers (mergeable, constant memory)."""
    raw = common.purchases(spark, data_dir).filter(F.col("txn_date").isNotNull())
    return (
        raw.groupBy(month_start(F.col("txn_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers"),
        )
        .orderBy("month")
    )


def late_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: rows, rows logged more than 48 hours late, largest delay in days."""
    raw = common.purchases(spark, data_dir).filter(F.col("txn_date").isNotNull())
    return (
        raw.groupBy(month_start(F.col("txn_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(_is_late()).alias("n_late"),
            F.floor(F.max(_delay_micros()) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"),
        )
        .orderBy("month")
    )


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase and the share of each cohort buying in later months.

    Purchases collapse to distinct (customer, month) pairs first, so the
    per-customer window sees at most one row per month.
    """
    t = common.transactions(spark, data_dir).filter(F.col("txn_date").isNotNull())
    active = t.select("customer_id", month_start(F.col("txn_date")).alias("month")).distinct()
    per_customer = Window.partitionBy("customer_id")
    tagged = active.withColumn("cohort_month", F.min("month").over(per_customer)).withColumn(
        "month_offset", F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    )
    counts = tagged.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(per_cohort)
    return counts.select(
        "cohort_month",
        "month_offset",
        size.cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers").cast("double") / size.cast("double")).alias("retention"),
    ).orderBy("cohort_month", "month_offset")
