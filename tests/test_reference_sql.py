"""Every job that has reference SQL returns exactly what the SQL states (sf0.01 and odd rows)."""

from __future__ import annotations

import os

import pytest

from tests.compare import duckdb_rows, mismatches
from valuelens.plans import inputs, model, published, segments, value
from valuelens.plans.reference_sql import reference_sql

MODULES = [inputs, segments, value, model, published]
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


BATCH = sorted(n for n in SQL if job(n) is not None)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf001, name):
    got = job(name)(spark, sf001).collect()
    expected = duckdb_rows(sf001, SQL[name])
    bad = mismatches(got, expected)
    assert not bad, f"{name}: {len(bad)} mismatches, first {bad[:2]}"


@pytest.mark.parametrize("name", BATCH)
def test_odd_rows_match_reference_sql(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    got = job(name)(spark, odd).collect()
    bad = mismatches(got, duckdb_rows(odd, SQL[name]))
    assert not bad, f"{name}: {len(bad)} mismatches, first {bad[:2]}"
