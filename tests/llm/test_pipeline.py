"""The corpus pipeline: each stage's decisions take effect and all columns survive."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import plain
from valuelens.llm import near_duplicates
from valuelens.sources.tables import read_table


def test_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").withColumn("score", near_duplicates.F.lit("kept"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before.count()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, sf0001, "benchmark").collect()]
    assert not [d for d, (_, hit, _) in plain.benchmark_hits(rows, items).items() if hit]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {(r.doc_id, r.text) for r in tokens} == {(d, t or "") for d, t in rows}
    assert all(r.n_tokens == len(r.ids) for r in tokens)


def test_near_duplicates_with_repeated_ids(spark):
    """The texts are made up for the test."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(3, b, 1), (5, b, 2), (5, a, 3), (7, c, 4), (7, c, 4), (8, c, 5), (9, None, 6), (9, None, 6), (None, b, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash int")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    want = [(3, b, 1), (5, a, 3), (7, c, 4), (9, None, 6), (9, None, 6), (None, b, 7)]
    assert sorted(map(tuple, left.collect()), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


def test_encoding_and_decoding_take_turns(spark, sf0001):
    """Two Python steps in one plan would keep two workers per core in memory."""
    tokens = corpus_pipeline.encode_documents(spark, read_table(spark, sf0001, "documents"), sf0001)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
