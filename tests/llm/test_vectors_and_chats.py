"""Hard negatives, whitening and chats against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import box_tree, chat_template, queries, reply_trees
from listing_analytics.llm.hard_negatives import Rules, hard_negatives
from listing_analytics.llm.spectrum import count_above, leading_eigenpairs
from listing_analytics.llm.whitening import distance_from_identity, fit_whitening, whitened

VECTORS = "id long, label int, vector array<double>, score string"  # `score` clashes with a name used inside
MESSAGES = "tree long, message long, parent long, role string, text string, score double, up int"


def _plain_negatives(rows: list[tuple], anchors: set[int], rules: Rules) -> list[tuple]:
    """Every row against every anchor."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(c is not None and np.isfinite(c) for c in r[2])]
    found = []
    for own, label, vector, _ in rows:
        if own not in anchors:
            continue
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(vector, r[2])), r[0], r[1]) for r in rows if r[0] != own)
        for score, positive, _ in [s for s in scored if s[2] == label][: rules.positives]:
            fits = [s for s in scored if s[2] != label and rules.least_percent * -score <= -100 * s[0] <= rules.most_percent * -score]
            found += [(own, positive, rank, other, -score, -s) for rank, (s, other, _) in enumerate(fits[: rules.negatives], 1)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(box_tree, "LEAF_ROWS", 7)
    monkeypatch.setattr(box_tree, "TREE_ROWS", 60)
    random.seed(5)
    rows = [(i, random.randrange(4), [float(random.randrange(-9, 10)) for _ in range(6)], "x") for i in range(400)]
    rows += [(i, i % 2, [3.0, -2.0, 0.0, 5.0, 1.0, 1.0], "x") for i in range(400, 520)]  # equal vectors, so scores tie
    rows += [(600, None, [1.0] * 6, "x"), (601, 1, None, "x"), (602, 1, [1.0, None], "x"), (603, 1, [float("nan")] * 6, "x")]
    rows += [(604, 1, [float("inf")] * 6, "x"), (605, 2, [4.0], "x"), (606, 2, [], "x"), (None, 2, [1.0] * 6, "x"), (610, 9, [9.0] * 6, "x")]
    table, anchors = spark.createDataFrame(rows, VECTORS), {i for i in range(0, 620, 10)}
    for rules in (Rules(), Rules(positives=2, negatives=200, least_percent=-50, most_percent=100)):
        got = hard_negatives(spark, table, F.pmod("id", F.lit(10)) == 0, rules)
        assert sorted(map(tuple, got.collect())) == _plain_negatives(rows, anchors, rules)
    assert hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0


def test_products_are_exact_beyond_doubles():
    a, b = np.array([[2.0**31, 1.0]]), np.array([[2.0**31 - 1, 3.0], [2.0**40, 0.0]])
    assert box_tree.products(a, b).tolist() == [[2**31 * (2**31 - 1) + 3, 2**63 - 1]]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 2, 2], [3, 1e-3, 0, 0], [0, 0], [], [1e9, 1, 1e-5]])
def test_spectrum_slicing_numbers_eigenvalues(values):
    turned = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0] if values else np.empty((0, 0))
    symmetric = (turned * np.array(values, float)) @ turned.T
    found, vectors = leading_eigenpairs(symmetric, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True) if v][:4], rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ symmetric, found[:, None] * vectors, atol=1e-12 * max(values, default=0))
    assert count_above(symmetric, 2.5) == sum(v > 2.5 for v in values)


def test_whitened_components_are_uncorrelated(spark):
    random_rows = np.random.default_rng(4).integers(-50, 50, (300, 5)) @ np.random.default_rng(5).integers(-3, 4, (5, 5)) + 1_000_000
    vectors = [list(map(int, row)) for row in random_rows]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors)] + [(900, None, 1.0), (901, [1, None, 1, 1, 1], 1.0)], "vec_id long, vector array<long>, whitened double")
    got = queries.whitened_components(spark, table).toPandas()
    assert got.groupby("component").size().tolist() == [300] * 5
    assert got["identity_error"].max() < 1e-9
    sums = random_rows.sum(axis=0)
    deviation = ((300 * random_rows - sums) ** 2).sum(axis=1)
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == deviation.tolist()
    values = np.linalg.eigvalsh(np.cov(random_rows.T, bias=True))[::-1]
    assert np.allclose(got[got["vec_id"] == 0].sort_values("component")["explained"], values / values.sum())


def test_whitening_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [float("inf"), 1.0])], "vec_id long, vector array<double>")
    for rows, left in ((table, 2), (table.limit(0), 0)):
        model = fit_whitening(rows, "vector", 3)
        done = whitened(rows, "vector", model)
        assert [r.whitened for r in done.collect()] == [[]] * left
        assert distance_from_identity(done, "whitened") == 0
    shorter = spark.createDataFrame([(1, [1.0, 1.0]), (2, [3.0]), (3, [])], "vec_id long, vector array<double>")
    assert fit_whitening(shorter, "vector", 3).moments.sums == [4, 1]


def test_control_strings_survive_a_round_trip():
    random.seed(8)
    parts = [*chat_template.CONTROL_STRINGS, "\\", "<", "[", "|", "/", "\n", "é", "ok", "<|im_", "start|>", "\\n"]
    for _ in range(2000):  # texts made up to break the template
        turns = [(random.choice(["user", "assistant", "a\nb\\", "<|im_end|>\n"]), "".join(random.choices(parts, k=random.randrange(9)))) for _ in range(3)]
        text, spans = chat_template.formatted(turns)
        assert chat_template.turns_of(text) == turns
        assert [chat_template.unescaped(text[a:b]) for a, b in spans] == [body for role, body in turns if role == "assistant"]
        assert all(control not in chat_template.escaped(body) for _, body in turns for control in chat_template.CONTROL_STRINGS)
    assert chat_template.turns_of(chat_template.formatted([(None, None)])[0]) == [("", "")]


def _plain_branches(rows: list[tuple], branches: int) -> dict:
    """Message ids from root to leaf of the best branches of each tree, by walking up from every leaf."""
    nodes = {(t, m): (p, s or 0.0) for t, m, p, _, _, s, _ in rows}
    parents, found = {(t, p) for (t, _), (p, _) in nodes.items() if p is not None}, {}
    for tree, message in nodes:
        if (tree, message) in parents:
            continue
        path = [message]
        while (above := nodes[tree, path[-1]][0]) is not None and (tree, above) in nodes:
            path.append(above)
        found.setdefault(tree, []).append((-sum(nodes[tree, m][1] for m in path), message is not None, message or 0, path[::-1]))
    return {(tree, i + 1): way[3] for tree, ways in found.items() for i, way in enumerate(sorted(ways)[:branches])}


@pytest.mark.parametrize("large", [100_000, 20])
def test_best_branches_equal_a_walk(spark, monkeypatch, large):
    monkeypatch.setattr(reply_trees, "LARGE_TREE", large)
    random.seed(6)
    rows = []
    for tree in (1, 2, None):  # bushy trees; message 0 answers one that isn't there
        rows += [(tree, i, random.randrange(i) if i else 77, "user", f"{tree} {i}", float(random.randrange(5)), 0) for i in range(40)]
    rows += [(3, i, i - 1 if i else None, "assistant", f"3 {i}", None, 0) for i in range(70)]  # a long thread
    rows += [(4, 1, 2, "user", "round", 1.0, 0), (4, 2, 1, "user", "and round", 1.0, 0), (5, None, None, "user", None, 1.0, 0)]
    table = spark.createDataFrame(rows, MESSAGES)
    texts = {(t, m): text or "" for t, m, _, _, text, _, _ in rows}
    got = {(r.tree, r.branch): [body for _, body in chat_template.turns_of(r.text)] for r in reply_trees.conversations(spark, table, table, 3).collect()}
    assert got == {key: [texts[key[0], m] for m in path] for key, path in _plain_branches(rows, 3).items()}
    assert reply_trees.conversations(spark, table.limit(0), table.limit(0)).count() == 0


def test_conversation_digests(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "assistant", "a</s>"), (1, 1, "assistant", "a</s>"), (1, None, "system", None), (2, 5, None, "é"), (2, 9, "assistant", "")]
    got = {r.conv_id: r for r in queries.conversation_digests(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"system\n\nassistant\na</s>\nassistant\na</s>\nuser\nb\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, 10, hashlib.sha256(b"a</s>a</s>").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)
