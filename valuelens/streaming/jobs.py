"""Streaming ingestion, daily spend, per-customer RFM state and live customer value."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuelens.functions.dates import ntz_literal, to_datetime, whole_days_between, window_start
from valuelens.operators.rfm import FEATURE_COLUMNS, score_rfm
from valuelens.operators.value import lifetime_value, valid_estimates
from valuelens.sources.warehouse import KeyedTable, list_names, path_exists, read_text, write_text

log = logging.getLogger(__name__)

LATE_ROWS_UP_TO = "121 days"
RISKY_SEGMENTS = ("At-Risk", "Lost")


def _writer(df: DataFrame, checkpoint: str, name: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def _start_stateful(writer, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state is spread over two partitions per core, or the session's number if that is lower.

    Every state partition writes files of its own in each micro-batch, and a
    stream keeps the number it first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)


def _kept(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Let ``apply`` use a micro-batch several times while its state is updated once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append keyed purchases ``(customer_id, txn_date, amount_usd)`` to a Parquet table.

    The file sink commits each micro-batch exactly once (its log lives beside
    the data), so a restart neither loses nor repeats rows.  Rows left out
    for a null key are counted as the observed metric ``ingest.null_key_rows``
    of every micro-batch.
    """
    observed = stream.observe("ingest", F.count_if(F.col("customer_id").isNull()).alias("null_key_rows"))
    typed = observed.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("bigint"),
        F.col("txn_date").cast("timestamp_ntz"),
        F.col("amount_usd").cast("decimal(18,2)"),
    )
    return (
        _writer(typed, checkpoint, "purchase_ingest", available_now)
        .format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .start()
    )


def start_daily_spend(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows and exact spend per purchase day, corrected as late rows arrive.

    A watermark of 121 days on the purchase time keeps every row logged up
    to 120 days late and lets Spark drop the state of days no late row can
    reach any more.  Each micro-batch upserts the changed days (absolute
    totals from the state store) into a keyed table under its batch id.
    """
    epoch = ntz_literal("1970-01-01")
    daily = (
        stream.filter(F.col("txn_date").isNotNull())
        # Event time as an instant whose UTC wall clock is the zone-less purchase time,
        # so one-day windows are the purchase's calendar day in any session time zone.
        .withColumn("_event", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("txn_date"))))
        .withWatermark("_event", LATE_ROWS_UP_TO)
        .groupBy(F.window("_event", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amount"),
        )
        .select(
            F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int")).alias(
                "purchase_day"
            ),
            "n_rows",
            "total_amount",
        )
    )
    table = KeyedTable(daily.sparkSession, table_root, key=["purchase_day"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id=f"batch-{batch_id}")

    writer = _writer(daily, checkpoint, "daily_spend", available_now).outputMode("update").foreachBatch(_kept(upsert))
    return _start_stateful(writer, daily.sparkSession)


def _feature_state(stream: DataFrame, as_of: str | dt.datetime, window_months: int) -> DataFrame:
    as_of_ts = to_datetime(as_of)
    start = window_start(as_of_ts, window_months)
    d = F.col("txn_date")
    scoped = stream.filter(
        F.col("customer_id").isNotNull() & (d.isNull() | ((d >= ntz_literal(start)) & (d < ntz_literal(as_of_ts))))
    )
    return scoped.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_purchase"),
        F.count("txn_date").alias("frequency"),
        F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("monetary_exact"),
    )


def _with_recency(df: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    return df.withColumns(
        {
            "monetary": F.col("monetary_exact").cast("double"),
            "recency_days": whole_days_between(F.col("last_purchase"), ntz_literal(to_datetime(as_of))),
        }
    )


def start_rfm_features(
    stream: DataFrame,
    table_root: str,
    checkpoint: str,
    as_of: str | dt.datetime = "2024-12-31",
    window_months: int = 18,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-customer RFM features kept current as purchases (late ones included) arrive.

    The streaming aggregation holds one state row per customer; each
    micro-batch upserts the customers it changed, with their absolute
    features, into a keyed table (``monetary_exact`` kept for ranking).
    """
    state = _feature_state(stream, as_of, window_months)
    table = KeyedTable(state.sparkSession, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _with_recency(batch, as_of).select(*FEATURE_COLUMNS, "monetary_exact")
        table.merge(rows, batch_id=f"batch-{batch_id}")

    writer = _writer(state, checkpoint, "rfm_features", available_now).outputMode("update").foreachBatch(_kept(upsert))
    return _start_stateful(writer, state.sparkSession)


def start_customer_value(
    stream: DataFrame,
    customers: DataFrame,
    estimates: DataFrame,
    root: str,
    checkpoint: str,
    as_of: str | dt.datetime = "2024-12-31",
    window_months: int = 18,
    alert_deciles: int = 9,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep segment, churn estimate and lifetime value of every customer current, and raise alerts.

    Per micro-batch: upsert the changed customers' features (``root/features``),
    rescore every customer from the feature table (scores depend on the
    whole population), value them with the outside churn estimates
    (``root/value``) and append an alert for each registered customer in
    the top value deciles whose segment moved from a healthy one into
    At-Risk or Lost (``root/alerts``, one file set per batch id).
    """
    spark = stream.sparkSession
    state = _feature_state(stream, as_of, window_months)
    features = KeyedTable(spark, f"{root}/features")
    values = KeyedTable(spark, f"{root}/value")
    alerts_path = f"{root}/alerts"
    usable = valid_estimates(estimates).select("customer_id", "churn_probability")
    registered = customers.select("customer_id")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        rows = _with_recency(batch, as_of).select(*FEATURE_COLUMNS, "monetary_exact")
        features.merge(rows, batch_id=tag)
        if tag in values.applied_batches():
            return
        scored = score_rfm(features.read(), stored=True).select("customer_id", "segment", "recency_days", "monetary")
        # Kept while customers are valued, which reads them several times.
        known = scored.join(usable, "customer_id", "left").persist()
        try:
            valued = lifetime_value(known.filter("churn_probability IS NOT NULL")).select(
                "customer_id", "segment", "recency_days", "monetary", "churn_probability", "clv_usd",
                "churn_predicted", "clv_decile",
            )
            others = known.filter("churn_probability IS NULL").select("customer_id", "segment")
            version = values.write(valued.unionByName(others, allowMissingColumns=True))
        finally:
            known.unpersist()
        previous = values.read()
        if previous is not None:
            before = previous.select("customer_id", F.col("segment").alias("segment_before"))
            moved = (
                values.read(version)
                .join(before, "customer_id", "inner")
                .join(registered, "customer_id", "left_semi")
                .filter(
                    (F.col("clv_decile") >= alert_deciles)
                    & F.col("segment").isin(*RISKY_SEGMENTS)
                    & ~F.col("segment_before").isin(*RISKY_SEGMENTS)
                )
                .select(
                    F.lit(batch_id).cast("bigint").alias("batch_id"), "customer_id", "segment_before",
                    F.col("segment").alias("segment_after"), "clv_usd", "churn_probability", "clv_decile",
                )
            )
            write_alerts(spark, alerts_path, batch_id, moved)
        values.publish(version, tag)

    writer = _writer(state, checkpoint, "customer_value", available_now).outputMode("update").foreachBatch(_kept(refresh))
    return _start_stateful(writer, spark)


def write_alerts(spark, alerts_path: str, batch_id: int, alerts: DataFrame) -> None:
    """Write one batch's alerts once: a fresh attempt folder, published by a marker file."""
    marker = f"{alerts_path}/_published/{batch_id}"
    if path_exists(spark, marker):
        return
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    alerts.write.mode("errorifexists").parquet(f"{alerts_path}/{batch_id}/{attempt}")
    write_text(spark, marker, attempt)


def read_alerts(spark, alerts_path: str) -> DataFrame | None:
    """All published alerts (attempts of a failed run that were never published are ignored)."""
    paths = [
        f"{alerts_path}/{b}/{read_text(spark, f'{alerts_path}/_published/{b}')}"
        for b in list_names(spark, f"{alerts_path}/_published")
        if b.isdigit()
    ]
    return spark.read.parquet(*paths) if paths else None
