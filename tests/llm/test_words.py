"""Operators on words and tokens against plain versions: marker-based encoding, alignment of tokenizers, periodic runs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from valuelens.llm import alignment, bpe, jobs, marked_pieces, periodic_runs
from valuelens.llm.suffix_tree import SuffixTree

SCHEMA = "doc_id bigint, text string, ids string, _piece int, column_0 string"
# White space and markers in odd places, other scripts, strings of special tokens; made up for the test.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "▁", "▁ x", " ▁x", "x▁ y", "<s> <|endoftext|> <0x41>", "\n",
    "a\n b\n  c", "a  b", "a　 b", "一 二", "a" * 3000, "  " * 500 + "x", "\U0001f642 é " * 200, "a\x00 b",
    "The same words, the same words.", "The same words, the same words.", "1234 567 89",
]


def model_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def marker_model():
    return marked_pieces.read_model(model_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, t, "taken", 1, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_marked_words_give_the_ids_of_whole_texts(docs, marker_model):
    processor = marked_pieces.load(marker_model)
    rows = marked_pieces.decode_ids(marked_pieces.encode_texts(docs, marker_model), marker_model).collect()
    want = {i if i != 7 else None: processor.encode(t or "", add_bos=True, add_eos=True) for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in rows} == want
    assert all(r["decoded"] == processor.decode(r["ids"]) and r["_piece"] == 1 and r["column_0"] == "other" for r in rows)


def plain_alignment(texts, byte_model, marker_model):
    """Per text its number of tokens on both sides, groups, links, digest, links of highest count, and sum of counts."""
    a_side, b_side = Tokenizer.from_str(byte_model), marked_pieces.load(marker_model)
    a_side.encode_special_tokens = True
    spelled_a = bpe.token_bytes(a_side)
    found, held = [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        names = [b_side.id_to_piece(i) for i in b]
        spelled_b = [bytes([int(n[3:5], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = (" " + text).encode() if text else b""
        if b"".join(spelled_a[i] for i in a) != whole or b"".join(spelled_b) != whole:
            a = b = []
        ends = [np.cumsum([0, *map(len, side)]).tolist() for side in ([spelled_a[i] for i in a], spelled_b[: len(b)])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        spans = [[(e.index(x), e.index(y)) for x, y in zip(cuts, cuts[1:])] for e in ends]
        groups = [(a[i:j], b[k:m]) for (i, j), (k, m) in zip(*spans)]
        links = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(links))
        found.append((a, b, groups, links))
    highest = defaultdict(int)
    for (x, _), count in held.items():
        highest[x] = max(highest[x], count)
    for a, b, groups, links in found:
        shown = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        best = sum(held[link] == highest[link[0]] for link in links)
        yield len(a), len(b), len(groups), len(links), digest, best, sum(held[link] for link in links)


def test_alignment(docs, marker_model):
    byte_model = bpe.read_model(model_path("byte_bpe_50k.json"))
    rows = alignment.align_tokens(docs, byte_model, marker_model).collect()
    want = plain_alignment(TEXTS, byte_model, marker_model)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i if i != 7 else None: w for i, w in enumerate(want)}
    assert all(r["ids"] == "taken" and r["_piece"] == 1 for r in rows)


def test_suffix_tree():
    rng = random.Random(1)
    for _ in range(300):
        own = [rng.randint(1, 3) for _ in range(rng.randint(1, 25))]
        n, tree = len(own), SuffixTree(np.array(own))
        assert tree.order.tolist() == sorted(range(n), key=lambda i: own[i:])
        assert np.argsort(tree.falling(np.array(own))).tolist() == sorted(range(n), key=lambda i: [-x for x in own[i:]])
        i, j = np.triu_indices(n + 1, 1)
        common = [len(os.path.commonprefix([own[a:], own[b:]])) for a, b in zip(i, j)]
        assert tree.agree(i, j).tolist() == common


def plain_runs(words, min_words=24, min_repeats=3):
    """Every maximal stretch that keeps a period, for its smallest period."""
    n, found = len(words), []
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(2, 2), (6, 3), (24, 3)])
def test_runs_of_short_sequences(limits):
    rng = random.Random(2)
    for _ in range(400):
        own = [rng.randint(1, 2) for _ in range(rng.randint(1, 80))]
        if rng.random() < 0.5:
            at, period = rng.randrange(len(own)), rng.randint(1, 9)
            own = own[:at] + [own[min(len(own) - 1, at + i % period)] for i in range(len(own) - at)]
        got = [tuple(run) for run in periodic_runs.runs_of(np.array(own), *limits).tolist()]
        assert sorted(got, key=lambda run: (run[0], run[2])) == plain_runs(own, *limits)


def test_repeated_phrases_in_texts(spark):
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    phrase = prose(11)
    cases = [
        prose(400), phrase * 5 + prose(60), prose(90) + phrase * 3 + phrase[:4], ["a"] * 23, ["a"] * 24, prose(50) * 4, [],
        prose(30) + ["x", "y"] * 15 + ["x", "y", "z"] * 10 + prose(5), (["b"] * 30 + ["c"] * 30) * 3, (phrase * 3)[:-1],
    ]
    rows = [(i, "\n ".join(words), "taken") for i, words in enumerate(cases)] + [(len(cases), None, None), (0, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect() if r["text"] != "" or r["doc_id"] == 6}
    report = {r["doc_id"]: r for r in jobs.repetition_report(docs.filter("doc_id > 0")).collect()}
    for i, words in enumerate([*cases, []]):
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        if i:
            best = max(runs, key=lambda run: (run[1] / run[2], -run[0]), default=(None,) * 3)
            assert tuple(report[i])[1:5] == (len(runs), *best)
            assert report[i]["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()


def test_empty_table(docs, marker_model):
    none = docs.limit(0)
    byte_model = bpe.read_model(model_path("byte_bpe_50k.json"))
    for out in (
        marked_pieces.encode_texts(none, marker_model), alignment.align_tokens(none, byte_model, marker_model),
        periodic_runs.find_runs(none),
    ):
        assert out.collect() == []
