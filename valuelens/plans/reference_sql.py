"""DuckDB SQL stating the exact result of the jobs that SQL can express.

Each ``<job>.sql`` file beside this module reads the input tables as views
named ``customers``, ``purchases`` and ``churn_estimates``; the tests compare
each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("valuelens.plans")
    out = {}
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
