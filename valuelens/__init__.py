"""Customer-value analytics on Spark.

From a purchase log and a customer register the library computes recency /
frequency / monetary (RFM) features, scores and segments; trains and
validates an L2-regularised logistic churn model; values every customer as a
discounted perpetuity of margin; and reports where that value sits and how
much of it is at risk.  Every step is a ``DataFrame -> DataFrame`` transform
built from Spark SQL expressions, so it runs distributed and gives the same
answer however the data is partitioned.
"""

from valuelens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
