"""Quality rules judged per host: sites that mostly fail lose all their pages.

Every document is measured over its whole text.  Rule failures are counted
per host, each host's failure rate is pulled towards the rate of all hosts
(an empirical beta prior, so that a host of three pages is not judged by
those alone), and the host's verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.text import WHITESPACE, text_or_empty
from valuelens.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINE_SHARE = 0.5
MAX_HOST_FAILURE_RATE = 0.5
_SPACES = r"[ \t-\r]"


def _covered_words(repeated: Column) -> Column:
    """Words covered by windows that start at the sorted positions ``repeated``."""
    steps = F.transform(
        repeated, lambda at, i: F.least(F.coalesce(F.get(repeated, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`` to each row.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside five-word windows that occur at least twice in
    the text.  A null text has no words and no lines.  Only the columns
    ``doc_id`` and ``source`` are carried along.
    """
    text = text_or_empty()
    stripped = F.btrim(text, F.lit(WHITESPACE))
    first = docs.select(
        "doc_id",
        "source",
        F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"{_SPACES}+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "").alias("lines"),
        F.char_length(F.regexp_replace(text, f"{_SPACES}+", "")).cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    )
    # Windows are compared by 64-bit hashes, within one document only.
    hashed = first.select(
        "doc_id", "source", "word_chars", "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(
            F.size("words") > WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1),
                lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)),
            ),
        ).alias("windows"),
    )
    # Only texts with a repeated window take the sort that finds where it stands.
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn(
        "ordered",
        F.when(some_repeat, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    ).drop("windows")
    ordered = F.col("ordered")
    repeated = placed.withColumn(
        "repeated",
        F.sort_array(
            F.transform(
                F.filter(
                    ordered,
                    lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)),
                ),
                lambda x: x["at"],
            )
        ),
    ).drop("ordered")
    return repeated.withColumn(
        "n_repeat_words",
        F.when(F.col("repeated").isNotNull(), _covered_words(F.col("repeated"))).otherwise(0).cast("bigint"),
    ).drop("repeated")


def failed_rules(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``rule_failed`` (that, symbols or repeated lines)."""
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    symbols = F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")
    lines = F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")
    return measures.withColumn("base_failed", base).withColumn("rule_failed", base | symbols | lines)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution that host failure rates follow, by the method of moments.

    The spread that chance alone gives to rates of small hosts is taken off.
    One row of sums reaches the driver.
    """
    rate = F.col("failures") / F.col("documents")
    r = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("documents").alias("n"),
        F.sum("failures").alias("k"),
        F.sum(F.col("documents") * rate * rate).alias("square"),
    ).first()
    if not r["n"]:
        return 1.0, 1.0
    mean = min(max(r["k"] / r["n"], 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean) * r["hosts"] / r["n"]
    spread = max(r["square"] / r["n"] - mean * mean - chance, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def judge_by_host(docs: DataFrame, max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measure every document and add ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept when it fails no rule and its host's shrunk failure
    rate is at most ``max_host_rate``.

    Documents without a ``source`` are judged together as one host.  Null or
    empty texts have no words and so fail.  Repeated rows count as often as
    they occur.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # The measures are read twice, so they are written once; they hold no text.
    measures = failed_rules(measure_documents(docs)).withColumn("host", F.coalesce("source", F.lit(""))).checkpoint()
    hosts = measures.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("rule_failed").alias("failures")
    )
    failed, passed = beta_prior(hosts)
    verdicts = hosts.select(
        "host", ((F.col("failures") + failed) / (F.col("documents") + failed + passed)).alias("host_failure_rate")
    )
    judged = measures.join(verdicts, "host").withColumn("host_rejected", F.col("host_failure_rate") > max_host_rate)
    return judged.withColumn("kept", ~F.col("rule_failed") & ~F.col("host_rejected"))
