"""Answering browse and search requests as they arrive.

Each session's page size and search term live in Spark's state store and
carry across micro-batches; the per-session step function is the same
rule set as the batch replay.  How many rows a page shows comes from a
join with the per-model counts of the (fixed) predictions table.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from listing_analytics.operators.requests import SIZE_PATTERN, STATE_DDL, with_page_rows
from listing_analytics.schema import LARGEST_PAGE, PAGE_LIMIT, PAGE_STEP, SEARCH_PLACEHOLDER
from listing_analytics.streaming.batches import batch_output, file_stream, read_batches

SIZE_TEXT = re.compile(SIZE_PATTERN)

STEP_DDL = "request_id bigint, session_id bigint, status string, page_limit bigint, term_filter string"
SESSION_STATE_DDL = "page_limit bigint, term string"


def step(limit: int, term: str, action: str, model_search, load_num):
    """One request applied to a session's (limit, term).

    Returns (status, page_limit, term_filter, new_limit, new_term).
    """
    search = model_search if model_search is not None else ""
    size_text = load_num if load_num is not None else ""
    if action == "submit":
        if size_text == "":
            new_limit = limit + PAGE_STEP
        else:
            match = SIZE_TEXT.match(size_text)
            if match is None:
                return "invalid_size", None, None, limit, term
            digits = match.group(1).lstrip("0")
            new_limit = min(int(digits[:20] or 0), LARGEST_PAGE)
        if search not in ("", SEARCH_PLACEHOLDER):
            return "ok", new_limit, search, new_limit, search
        return "ok", new_limit, None, new_limit, term
    if action == "load_more":
        new_limit = limit + PAGE_STEP
        return "ok", new_limit, (term if term != "" else None), new_limit, term
    return "ok", limit, None, limit, term


def replay_session(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one session's newly arrived requests in time order."""
    limit, term = state.get if state.exists else (PAGE_LIMIT, "")
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    arrived = pd.concat(frames, ignore_index=True).sort_values(["requested_at", "request_id"])
    out = []
    for row in arrived.itertuples(index=False):
        status, page_limit, term_filter, limit, term = step(limit, term, row.action, row.model_search, row.load_num)
        out.append((row.request_id, row.session_id, status, page_limit, term_filter))
    state.update((int(limit), term))
    yield pd.DataFrame(out, columns=["request_id", "session_id", "status", "page_limit", "term_filter"]).astype(
        {"page_limit": "Int64"}
    )


def session_states(requests: DataFrame) -> DataFrame:
    """Per request state from a stream of requests, kept per session.

    The step function's module is shipped to the Python workers by value,
    so executors need no installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return requests.groupBy("session_id").applyInPandasWithState(
        replay_session, STEP_DDL, SESSION_STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )


def answer_requests_as_they_arrive(
    spark: SparkSession, source: str, schema, predictions: DataFrame, folder: str, files_per_batch: int = 8
) -> DataFrame:
    """Replay arriving requests; returns the state of every request so far."""
    states = session_states(file_stream(spark, source, schema, files_per_batch=files_per_batch))

    def process(batch: DataFrame, batch_id: int) -> None:
        with_page_rows(batch, predictions).write.parquet(batch_output(f"{folder}/answers", batch_id))

    query = (
        states.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    columns = [c.split(" ")[0] for c in STATE_DDL.split(", ")]
    return read_batches(spark, f"{folder}/answers").select(*columns)
