"""Pages, searches and the replay of logged requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import browse, requests
from listing_analytics.plans import queries

PREDICTIONS_DDL = (
    "vin string, model string, prediction decimal(38,2), price double, difference decimal(5,2), "
    "predictors string, make string, age int"
)


def _predictions(spark, n=80, model="Model7"):
    # Made-up published predictions.
    rows = [
        (f"V{i:016d}", model if i % 2 == 0 else "Other", 1000.0, 1000.0, 99.5, "0.1 ", f"Make{i % 5}", 3)
        for i in range(2 * n)
    ]
    df = spark.createDataFrame(rows, "vin string, model string, prediction double, price double, difference double, predictors string, make string, age int")
    return df.select(
        "vin", "model", F.col("prediction").cast("decimal(38,2)").alias("prediction"), "price",
        F.col("difference").cast("decimal(5,2)").alias("difference"), "predictors", "make", "age",
    )


def test_open_then_load_more_twice_gives_prefixes(spark):
    rows = _predictions(spark).where(F.col("model") == "Model7")
    pages = [browse.page(rows, None, 50), browse.load_more(rows, None, 50, 1), browse.load_more(rows, None, 50, 2)]
    got = [[r.vin for r in p.orderBy("idx").collect()] for p in pages]
    assert [len(g) for g in got] == [50, 75, 80]
    assert got[1][:50] == got[0] and got[2][:75] == got[1]


def test_search_is_exact_and_literal(spark):
    rows = _predictions(spark)
    assert browse.page(rows, "model7", 10).count() == 0
    assert browse.page(rows, "Model", 10).count() == 0
    assert browse.page(rows, "x' OR '1'='1", 10).count() == 0
    assert browse.page(rows, "Model7", 10).count() == 10
    assert browse.page(rows, "Search Car Model...", 10).count() == 10


@pytest.mark.parametrize("size", [-1, "abc", "1e2", 2.5, True])
def test_bad_page_size_raises(spark, size):
    with pytest.raises(ValueError):
        browse.page(_predictions(spark), None, size)


def test_zero_page_size_gives_no_rows(spark):
    assert browse.page(_predictions(spark), None, 0).count() == 0
    assert browse.page(_predictions(spark), None, " 75").count() == 75


def test_page_plan_is_a_top_k(spark, sf001):
    plan = queries.search_predictions_by_model(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    pushed = queries.filter_predictions_by_model(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,O'Lune)]" in pushed


def _requests(spark, rows):
    # Made-up request log of one session.
    base = dt.datetime(2021, 8, 1, 12, 0, 0)
    data = [(i + 1, 1, base + dt.timedelta(seconds=i), a, s, n) for i, (a, s, n) in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id bigint, session_id bigint, requested_at timestamp, action string, model_search string, load_num string"
    )


def test_replay_follows_the_session_rules(spark):
    log = _requests(
        spark,
        [
            ("open", None, None),
            ("submit", "Model7", "10"),
            ("load_more", None, None),
            ("submit", "Model7", "abc"),
            ("open", None, None),
            ("submit", "", ""),
            ("load_more", None, None),
            ("submit", "Search Car Model...", " 20 "),
            ("submit", "nothing", "-1"),
        ],
    )
    got = [
        (r.status, r.page_limit, r.term_filter, r.n_rows)
        for r in requests.replay_page_requests(log, _predictions(spark)).orderBy("request_id").collect()
    ]
    assert got == [
        ("ok", 50, None, 50),
        ("ok", 10, "Model7", 10),
        ("ok", 35, "Model7", 35),
        ("invalid_size", None, None, None),
        ("ok", 35, None, 35),
        ("ok", 60, None, 60),
        ("ok", 85, "Model7", 80),
        ("ok", 20, None, 20),
        ("invalid_size", None, None, None),
    ]


def test_answers_have_one_row_per_page_position(spark):
    log = _requests(spark, [("open", None, None), ("submit", "Model7", "5"), ("load_more", None, None)])
    preds = _predictions(spark)
    answers = requests.answer_page_requests(log, preds)
    counts = {r.request_id: r.n for r in answers.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 50, 2: 5, 3: 30}
    first = [r.vin for r in answers.where("request_id = 2").orderBy("idx").collect()]
    more = [r.vin for r in answers.where("request_id = 3").orderBy("idx").collect()]
    assert more[:5] == first


def test_streaming_step_matches_batch_replay(spark):
    from listing_analytics.streaming.requests import step

    limit, term, out = 50, "", []
    for a, s, n in [("open", None, None), ("submit", "Model7", "10"), ("load_more", None, None), ("submit", "x", "abc")]:
        status, page_limit, term_filter, limit, term = step(limit, term, a, s, n)
        out.append((status, page_limit, term_filter))
    assert out == [("ok", 50, None), ("ok", 10, "Model7"), ("ok", 35, "Model7"), ("invalid_size", None, None)]


def test_hot_session_split_into_chunks_matches_brute_force(spark):
    import random

    from listing_analytics.streaming.requests import step

    random.seed(3)
    # Made-up request log: one session holds most requests, with odd sizes and searches.
    actions = [
        ("open", None, None),
        ("load_more", None, None),
        ("submit", "Model7", ""),
        ("submit", "", "30"),
        ("submit", "Search Car Model...", " 75"),
        ("submit", "Other", "abc"),
        ("submit", None, "-1"),
        ("submit", "Model7", "5"),
    ]
    base = dt.datetime(2021, 8, 1)
    rows, rid = [], 0
    for session, n in [(1, 900), (2, 40), (3, 25)]:
        for i in range(n):
            rid += 1
            a, s, ln = random.choice(actions)
            rows.append((rid, session, base + dt.timedelta(seconds=i // 3), a, s, ln))
    random.shuffle(rows)
    log = spark.createDataFrame(
        rows, "request_id bigint, session_id bigint, requested_at timestamp, action string, model_search string, load_num string"
    )
    got = {
        r.request_id: (r.status, r.page_limit, r.term_filter)
        for r in requests.replay_states(log, chunks=24).collect()
    }
    want = {}
    for session in (1, 2, 3):
        limit, term = 50, ""
        for r in sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], r[0])):
            status, page_limit, term_filter, limit, term = step(limit, term, r[3], r[4], r[5])
            want[r[0]] = (status, page_limit, term_filter)
    assert got == want


def test_any_size_of_digits_is_accepted(spark):
    from listing_analytics.schema import LARGEST_PAGE
    from listing_analytics.streaming.requests import step

    sent = [("submit", "", "3000000000"), ("load_more", None, None), ("submit", "", "9" * 50), ("submit", "", "7"), ("load_more", None, None)]
    log, predictions = _requests(spark, sent), _predictions(spark)
    limits = {r.request_id: (r.status, r.page_limit) for r in requests.replay_states(log).collect()}
    assert limits == {1: ("ok", 3_000_000_000), 2: ("ok", 3_000_000_025), 3: ("ok", LARGEST_PAGE), 4: ("ok", 7), 5: ("ok", 32)}
    limit, term, streamed = 50, "", {}
    for number, request in enumerate(sent, start=1):
        status, page_limit, _, limit, term = step(limit, term, *request)
        streamed[number] = (status, page_limit)
    assert streamed == limits
    total = predictions.count()
    shown = {r.request_id: (r.page_limit, r.n_rows) for r in requests.replay_page_requests(log, predictions).collect()}
    assert shown == {1: (2**31 - 1, total), 2: (2**31 - 1, total), 3: (2**31 - 1, total), 4: (7, min(7, total)), 5: (32, min(32, total))}
    assert requests.answer_page_requests(log, predictions).count() == 3 * total + min(7, total) + min(32, total)


def test_load_more_filters_on_any_stored_term(spark):
    assert browse.load_more(_predictions(spark), "Search Car Model...").count() == 0
    assert browse.load_more(_predictions(spark), "").count() > 0


def test_ordered_positions_number_rows_without_a_group(spark):
    from listing_analytics.operators.ranking import ordered_positions

    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g string, v int")
    assert {(r.g, r.v, r.idx) for r in ordered_positions(df, [F.col("v")], group="g").collect()} == {(None, 1, 1), (None, 3, 2), ("a", 2, 1)}


def test_ordered_positions_split_one_large_group(spark):
    from listing_analytics.operators.ranking import ordered_positions

    # Made-up rows: group "a" holds most of them.
    rows = [("a" if i % 10 else "b", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = ordered_positions(df, [F.col("v").desc()], group="g").collect()
    for g in ("a", "b"):
        values = sorted((r.v for r in got if r.g == g), reverse=True)
        assert sorted((r.idx, r.v) for r in got if r.g == g) == list(enumerate(values, start=1))
