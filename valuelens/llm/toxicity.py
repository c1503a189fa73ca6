"""Toxicity scores learned from many weak voters instead of single labels.

Voters are words and word beginnings that stand out in documents labelled
toxic.  Each votes "toxic" where it occurs.  A generative model estimates,
without labels, how often each voter is right and which voters repeat one
another, and turns the votes on a document into a probability.  A linear
classifier trained on those probabilities scores every text; the labels then
only say where toxic begins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.batches import add_text_columns, pieces
from valuelens.llm.labelled import MAX_TRAINING_DOCUMENTS, fit_logistic, held_out, training_labels
from valuelens.session import checkpoint_root

MAX_VOTERS = 200
# Twice the log-likelihood ratio that a term must reach against chance.
MIN_EVIDENCE = 25.0
PREFIX_LENGTHS = (4, 5, 6, 7)
_WORD = regex.compile(r"\p{L}+")


def _terms(text: str) -> set[str]:
    """The text's words, and their beginnings marked by a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for n in PREFIX_LENGTHS for w in words if len(w) > n}


def count_terms(sample: DataFrame) -> DataFrame:
    """``term, toxic, clean``: labelled documents of either kind that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                toxic, clean = Counter(), Counter()
                for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist()):
                    (toxic if label else clean).update(_terms(text or ""))
                terms = list(toxic.keys() | clean.keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                     pa.array([clean[t] for t in terms], pa.int64())],
                    ["term", "toxic", "clean"],
                )

    counts = sample.select("text", "label").mapInArrow(run, "term string, toxic bigint, clean bigint")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_voters(counts: DataFrame, n_toxic: int, n_clean: int, limit: int = MAX_VOTERS) -> list[str]:
    """The terms whose presence speaks most clearly for toxicity (likelihood-ratio test)."""
    if not n_toxic or not n_clean:
        return []
    k, n = F.col("toxic"), F.col("toxic") + F.col("clean")
    base = n_toxic / (n_toxic + n_clean)
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    evidence = 2 * (part(k, n * base) + part(n - k, n * (1 - base)))
    precise = k / n > (1 + base) / 2
    top = counts.withColumn("evidence", evidence).filter(precise & (F.col("evidence") >= MIN_EVIDENCE))
    return [r.term for r in top.orderBy(F.desc("evidence"), "term").limit(limit).collect()]


class VoterSearch:
    """Finds in one pass over a text which voters occur in it."""

    def __init__(self, voters: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        for i, voter in enumerate(voters):
            term = voter.rstrip("*")
            known = self.automaton.get(term, ())
            self.automaton.add_word(term, (*known, (i, len(term), voter.endswith("*"))))
        if voters:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[int]:
        text, found = text.lower(), set()
        for end, ending_here in self.automaton.iter(text) if len(self.automaton) else ():
            for i, length, is_prefix in ending_here:
                start = end - length
                after = text[end + 1 : end + 2].isalpha()
                if not (start >= 0 and text[start].isalpha()) and after == is_prefix:
                    found.add(i)
        return sorted(found)


def add_votes(docs: DataFrame, voters: Sequence[str]) -> DataFrame:
    """Add ``votes``: the numbers of the voters that occur in each text."""

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        search = VoterSearch(voters)
        return lambda texts: [pa.array([search.find(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))]

    return add_text_columns(docs, [T.StructField("votes", T.ArrayType(T.IntegerType()))], start)


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each document is toxic, from its 0/1 ``votes`` alone.

    Expectation-maximisation over one hidden label: each voter has a rate of
    voting on toxic and on clean documents.  Voters that agree beyond what
    the label explains are correlated; each then counts only for its share
    of what the group says.
    """
    any_vote = votes.any(axis=1)
    p = np.where(any_vote, 0.9, 0.01)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        prior = np.clip(p.mean(), 1e-4, 0.5)
        on_toxic = (p @ votes + 0.5) / (p.sum() + 1)
        on_clean = ((1 - p) @ votes + 0.01) / ((1 - p).sum() + 1)
        expected = p[:, None] * on_toxic + (1 - p)[:, None] * on_clean
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(axis=0) + 1e-9)
        correlation = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.where(correlation > 0.2, correlation, 0).sum(axis=1).clip(1)
        for_vote = share * np.log(on_toxic / on_clean)
        # Silence of one voter among many says little; only that of all of them counts.
        none = np.log1p(-min(0.95, float(p @ any_vote / max(p.sum(), 1e-9))))
        odds = np.log(prior / (1 - prior)) + votes @ for_vote + np.where(any_vote, 0, none)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic from clean training documents with the fewest mistakes."""
    order = np.argsort(scores, kind="stable")
    scores, toxic = scores[order], toxic[order]
    # Toxic documents below each possible cut, and clean ones above it.
    mistakes = np.cumsum(toxic) + (1 - toxic).sum() - np.cumsum(1 - toxic)
    apart = np.flatnonzero(np.diff(scores) > 1e-9)
    if not len(apart):
        return 0.0
    best = apart[np.argmin(mistakes[apart])]
    return float(scores[best] + scores[best + 1]) / 2


def rate_toxicity(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted, votes`` for every document.

    Voters and weights are learned from at most ``max_training`` labelled
    documents, none of them held out; ids, languages and sources are no
    inputs.  Null or empty text has no votes and gets the lowest score.
    Repeated rows get equal scores.  Without labels of both kinds there are
    no voters and every score is 0.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    chosen = training_labels(labels, "toxic", max_training)
    # A bounded sample, written once because it is read twice.
    sample = texts.join(F.broadcast(chosen), "doc_id").checkpoint()
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    voters = choose_voters(count_terms(sample), sizes.get(1, 0), sizes.get(0, 0))
    score = F.lit(0.0)
    if voters:
        rows = add_votes(sample, voters).select("votes", "label").limit(2 * max_training).collect()
        votes = np.zeros((len(rows), len(voters)))
        for row, r in zip(votes, rows):
            row[r.votes] = 1
        x = np.column_stack([votes, votes.any(axis=1), np.ones(len(rows))])
        fitted = fit_logistic(x, label_model(votes), penalty=0.05)
        *weights, any_vote, base = fitted.tolist()
        base -= best_cut(x @ fitted, np.array([r.label for r in rows]))
        table = F.array(*[F.lit(w) for w in weights])
        total = F.aggregate("votes", F.lit(base), lambda sum_, i: sum_ + F.get(table, i))
        score = 1 / (1 + F.exp(-(total + F.when(F.size("votes") > 0, any_vote).otherwise(0.0))))
    scored = add_votes(texts, voters).select("doc_id", held_out().alias("held_out"), score.alias("score"), "votes")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
