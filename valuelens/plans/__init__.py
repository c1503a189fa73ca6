"""Named jobs: each function takes a session and the folder holding the input tables.

The folder must hold ``customers``, ``purchases`` and ``churn_estimates`` as
Parquet (``<name>.parquet``).  Jobs that persist results write below the
session's shared folder (``spark.checkpoint.dir``).
"""
