"""Structured Streaming jobs over the purchase log as it reaches the store.

Every job keeps its progress (offsets and operator state) in a checkpoint
folder, and its sink is either Spark's exactly-once file sink or a keyed
table whose merges are recorded under the micro-batch id, so a stopped or
failed job resumes without losing or doubling a row.
"""

from valuelens.streaming.jobs import (
    start_customer_value,
    start_daily_spend,
    start_ingest,
    start_rfm_features,
)
from valuelens.streaming.sources import purchase_stream

__all__ = ["purchase_stream", "start_customer_value", "start_daily_spend", "start_ingest", "start_rfm_features"]
