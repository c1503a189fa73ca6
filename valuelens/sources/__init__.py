"""Readers and validators for the purchase log and the customer register."""

from valuelens.sources.customers import clean_customers, labelled_customers, read_customers
from valuelens.sources.purchases import (
    as_transactions,
    observation_window,
    read_purchases,
)
from valuelens.sources.tables import read_table

__all__ = [
    "as_transactions",
    "clean_customers",
    "labelled_customers",
    "observation_window",
    "read_customers",
    "read_purchases",
    "read_table",
]
