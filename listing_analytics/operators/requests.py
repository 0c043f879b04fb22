"""Replaying logged browse and search requests against published predictions.

Each visitor session keeps a page size (starting at 50) and a search term.
``open`` shows the first page unfiltered; ``load_more`` grows the page by
25 and keeps the stored term; ``submit`` sets the size (blank grows it by
25) and, unless the search box is blank or holds its placeholder, a new
term.  A submitted size that isn't made of digits is refused and changes
nothing.

The state after each request is a running fold, expressed with running
window aggregates: the last size that was set, the number of +25 steps
since then, and the last term that was set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.text import percent_label
from listing_analytics.operators.browse import page_order
from listing_analytics.operators.ranking import first_rows, ordered_positions
from listing_analytics.schema import LARGEST_PAGE, PAGE_LIMIT, PAGE_STEP, SEARCH_PLACEHOLDER

# A submitted page size: ASCII digits with optional surrounding white space.
SIZE_PATTERN = r"^[ \t\n\x0b\f\r]*([0-9]+)[ \t\n\x0b\f\r]*$"

# Ranked rows that are joined to a request as one.
BLOCK_ROWS = PAGE_STEP

# Copies of the unfiltered ranking, and with them tasks that answer requests without a filter.
SPREAD = 32

# Longest page for which each task keeps its own first rows.
DEPTH_PER_TASK = 10_000

STATE_DDL = (
    "request_id bigint, session_id bigint, status string, page_limit int, "
    "term_filter string, n_rows bigint"
)


def request_effects(requests: DataFrame) -> DataFrame:
    """What each request does to its session's state, judged on its own.

    Adds ``valid``, ``adds`` (1 when the size grows by one step),
    ``set_size`` (a size the request sets), ``set_term`` (a term it
    stores) and ``own_filter`` (``'term'`` when the page filters by the
    stored term, ``'search'`` when by its own search text, else null).
    """
    search = F.coalesce(F.col("model_search"), F.lit(""))
    size_text = F.coalesce(F.col("load_num"), F.lit(""))
    digits = F.regexp_extract(size_text, SIZE_PATTERN, 1)
    largest = F.lit(LARGEST_PAGE).cast("decimal(38,0)")
    set_size = F.when(digits != "", F.least(F.coalesce(digits.try_cast("decimal(38,0)"), largest), largest).cast("bigint"))
    is_submit = F.col("action") == "submit"
    valid = ~is_submit | (size_text == "") | set_size.isNotNull()
    searches = is_submit & valid & (search != "") & (search != SEARCH_PLACEHOLDER)
    grows = (F.col("action") == "load_more") | (is_submit & valid & (size_text == ""))
    return requests.select(
        "request_id",
        "session_id",
        "requested_at",
        valid.alias("valid"),
        F.when(grows, 1).otherwise(0).alias("adds"),
        F.when(is_submit & valid, set_size).alias("set_size"),
        F.when(searches, search).alias("set_term"),
        F.when(F.col("action") == "load_more", F.lit("term"))
        .when(searches, F.lit("search"))
        .alias("own_filter"),
    )


def replay_states(requests: DataFrame, start_limit: int = PAGE_LIMIT, step: int = PAGE_STEP, chunks: int | None = None) -> DataFrame:
    """Page size and filter of every request after replaying its session.

    A two-level scan, so a session holding a large share of all requests
    is still spread over many tasks:

    1. The log's time span is cut into `chunks` equal slices (default: the
       shuffle partition count); a request's chunk is its slice, a pure
       function of its time, so every part of the plan agrees on it and
       chunks follow request order.
    2. Within each (session, chunk), running aggregates give the chunk's
       own effect up to each request.
    3. One summary row per (session, chunk) is folded over the session's
       earlier chunks into the state each chunk starts from.
    4. Each request combines its chunk's starting state with its own
       running effect.
    """
    order = ["requested_at", "request_id"]
    n = chunks or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    micros = F.unix_micros("requested_at")
    low, high = requests.agg(F.min(micros), F.max(micros)).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // n))
    effects = request_effects(requests)
    ranged = effects.withColumn("chunk", F.floor((micros - F.lit(low or 0)) / F.lit(width)).cast("int"))
    running = (
        Window.partitionBy("session_id", "chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole_chunk = Window.partitionBy("session_id", "chunk")
    counted = ranged.select(
        "*",
        F.sum("adds").over(running).alias("adds_so_far"),
        F.count(F.lit(1)).over(running).alias("position"),
        F.count(F.lit(1)).over(whole_chunk).alias("chunk_rows"),
    )
    local = counted.select(
        "*",
        F.last("set_size", ignorenulls=True).over(running).alias("last_size"),
        F.last(F.when(F.col("set_size").isNotNull(), F.col("adds_so_far")), ignorenulls=True)
        .over(running)
        .alias("adds_at_size"),
        F.last("set_term", ignorenulls=True).over(running).alias("last_term"),
    )
    # The last request of a chunk carries the chunk's whole effect; it is
    # picked on the existing partitioning, with no aggregation or shuffle.
    summaries = local.where(F.col("position") == F.col("chunk_rows"))
    earlier = Window.partitionBy("session_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    folded = summaries.select(
        "session_id",
        "chunk",
        F.col("adds_so_far").alias("chunk_adds"),
        F.col("last_size").alias("chunk_size"),
        (F.col("adds_so_far") - F.col("adds_at_size")).alias("adds_after_size"),
        F.col("last_term").alias("chunk_term"),
    ).withColumn("adds_before", F.coalesce(F.sum("chunk_adds").over(earlier), F.lit(0)))
    sized = F.when(F.col("chunk_size").isNotNull(), F.struct("chunk_size", "adds_after_size", "adds_before", "chunk_adds"))
    incoming = folded.select(
        "session_id",
        "chunk",
        F.last(sized, ignorenulls=True).over(earlier).alias("set"),
        "adds_before",
        F.last("chunk_term", ignorenulls=True).over(earlier).alias("in_term"),
    ).select(
        "session_id",
        "chunk",
        F.col("set.chunk_size").alias("in_size"),
        # +25 steps between the last size set before this chunk and the chunk start.
        F.when(
            F.col("set").isNotNull(),
            F.col("set.adds_after_size") + F.col("adds_before") - F.col("set.adds_before") - F.col("set.chunk_adds"),
        )
        .otherwise(F.col("adds_before"))
        .alias("in_adds"),
        "in_term",
    )
    state = local.join(incoming, on=["session_id", "chunk"], how="left")
    base = F.coalesce(F.col("in_size").cast("bigint"), F.lit(start_limit).cast("bigint"))
    limit = F.when(
        F.col("last_size").isNotNull(),
        F.col("last_size").cast("bigint") + F.lit(step) * (F.col("adds_so_far") - F.col("adds_at_size")),
    ).otherwise(base + F.lit(step) * (F.coalesce("in_adds", F.lit(0)) + F.col("adds_so_far")))
    term = F.coalesce(F.col("last_term"), F.col("in_term"), F.lit(""))
    term_filter = (
        F.when((F.col("own_filter") == "term") & (term != ""), term)
        .when(F.col("own_filter") == "search", F.col("set_term"))
    )
    return state.select(
        "request_id",
        "session_id",
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("invalid_size")).alias("status"),
        F.when(F.col("valid"), limit).alias("page_limit"),
        F.when(F.col("valid"), term_filter).alias("term_filter"),
    )


def model_counts(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows per model, and the one-row total, both aggregated partially per task."""
    per_model = predictions.groupBy("model").agg(F.count(F.lit(1)).alias("matches"))
    total = per_model.agg(F.coalesce(F.sum("matches"), F.lit(0)).cast("bigint").alias("total"))
    return per_model, total


def with_page_rows(states: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``n_rows``: how many rows each valid request's page shows.

    ``page_limit`` comes back as an int; a larger size is shown as the
    largest int, while ``n_rows`` follows the true size.
    """
    per_model, total = model_counts(predictions)
    # Unfiltered requests get keys that match no model, so they stay spread over all tasks.
    spread = F.concat(F.lit("\u0000"), (F.col("request_id") % 10_000).cast("string"))
    joined = states.withColumn("key", F.coalesce("term_filter", spread)).join(
        per_model.withColumnRenamed("model", "key"), on="key", how="left"
    ).crossJoin(F.broadcast(total))
    available = F.when(F.col("term_filter").isNull(), F.col("total")).otherwise(F.coalesce("matches", F.lit(0)))
    n_rows = F.when(F.col("status") == "ok", F.least(F.col("page_limit").cast("bigint"), available))
    shown = F.when(F.col("page_limit").isNotNull(), F.least("page_limit", F.lit(2**31 - 1))).cast("int")
    return joined.withColumns({"n_rows": n_rows, "page_limit": shown}).select(*[c.split(" ")[0] for c in STATE_DDL.split(", ")])


def replay_page_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per request: status, page size, model filter and rows shown."""
    return with_page_rows(replay_states(requests), predictions)


def ranked_pages(predictions: DataFrame, models: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """The first `depth` rows in page order, numbered: over the whole table and within each model.

    Up to `DEPTH_PER_TASK`, every task keeps that many rows (of each model) and
    only these are shuffled.  Longer pages are numbered by a global sort (see
    ``ranking``), so no page gathers in one task.  Labels are made here, once
    per ranked row.
    """
    rows = predictions.select("vin", "make", "model", "difference")
    wanted = rows.join(models, on="model", how="left_semi")
    if depth <= DEPTH_PER_TASK:
        top_all = first_rows(rows, page_order(), depth)
        within = Window.partitionBy("model").orderBy(*page_order())
        top_model = wanted.withColumn("idx", F.row_number().over(within)).where(F.col("idx") <= depth)
    else:
        top_all = ordered_positions(rows, page_order()).where(F.col("idx") <= depth)
        top_model = ordered_positions(wanted, page_order(), group="model").where(F.col("idx") <= depth)
    label = percent_label("difference").alias("accuracy_text")
    return top_all.select("*", label), top_model.select("*", label)


def page_depth_bound(requests: DataFrame, start_limit: int = PAGE_LIMIT, step: int = PAGE_STEP) -> int:
    """An upper bound on any request's page size, from per-session counts.

    No page is longer than the largest size a session sets (or the start
    size) plus one step for every growing request of that session.  This
    takes one partial aggregation, not a replay.
    """
    effects = request_effects(requests)
    per_session = effects.groupBy("session_id").agg(
        F.greatest(F.max("set_size").cast("bigint"), F.lit(start_limit).cast("bigint")).alias("base"),
        F.sum("adds").alias("adds"),
    )
    bound = per_session.agg(F.max(F.col("base") + F.lit(step) * F.col("adds"))).first()[0]
    return int(bound or 0)


def page_blocks(states: DataFrame) -> DataFrame:
    """One row per request and block of `BLOCK_ROWS` page positions, with the key of the ranked rows that it shows.

    Most requests have no filter and show the same first blocks; these have
    `SPREAD` keys, so their requests are spread over as many tasks.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.col("n_rows") - 1) / BLOCK_ROWS))
    spread = F.when(F.col("term_filter").isNull(), F.pmod("request_id", F.lit(SPREAD))).otherwise(0).cast("int")
    return states.select("request_id", F.col("term_filter").alias("page_filter"), "n_rows", spread.alias("spread"), F.explode(blocks).alias("block"))


def answer_page_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every row each logged request's page shows, numbered from 1.

    Ranked rows are packed into blocks of a page step.  Requests are matched to
    whole blocks, and rows are unpacked after the join.
    """
    states = replay_page_requests(requests, predictions).where(F.col("n_rows") > 0)
    states = states.select("request_id", "term_filter", "n_rows")
    # Every filter is some submitted search text, so these cover all filters
    # without running the replay a second time.
    models = request_effects(requests).where(F.col("set_term").isNotNull()).select(F.col("set_term").alias("model")).distinct()
    top_all, top_model = ranked_pages(predictions, models, page_depth_bound(requests))
    every = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    row = F.struct(F.col("idx").cast("int").alias("idx"), "vin", "make", "model", "difference", "accuracy_text")
    block = F.floor((F.col("idx") - 1) / BLOCK_ROWS).alias("block")

    def packed(ranked: DataFrame, page_filter: Column) -> DataFrame:
        return ranked.groupBy(page_filter.alias("page_filter"), block).agg(F.collect_list(row).alias("rows"))

    unfiltered = packed(top_all, F.lit(None).cast("string")).withColumn("spread", every)
    ranked = unfiltered.unionByName(packed(top_model, F.col("model")).withColumn("spread", F.lit(0))).alias("r")
    asked = page_blocks(states).alias("a")
    same = F.col("a.page_filter").eqNullSafe(F.col("r.page_filter")) & (F.col("a.block") == F.col("r.block")) & (F.col("a.spread") == F.col("r.spread"))
    shown = asked.join(ranked, same).select("request_id", "n_rows", F.explode("rows").alias("row"))
    return shown.where(F.col("row.idx") <= F.col("n_rows")).select("request_id", "row.*")


def search_term_match_counts(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """For each submitted search text: how often it was sent, how many rows match."""
    searched = requests.where(
        F.col("model_search").isNotNull()
        & (F.col("model_search") != "")
        & (F.col("model_search") != SEARCH_PLACEHOLDER)
    )
    sent = searched.groupBy("model_search").agg(F.count(F.lit(1)).alias("requests"))
    per_model, _ = model_counts(predictions)
    return sent.join(per_model.withColumnRenamed("model", "model_search"), on="model_search", how="left").select(
        "model_search", "requests", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )
