"""Fetch season data from the statistics service and parse its JSON responses.

Responses are parsed as ``VARIANT``, which stays in the JVM and, unlike a fixed JSON schema, distinguishes the number
``12`` from the string ``"12"``. Each body is parsed once and landed as an array of entries.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hoopledger.functions.text import parse_game_date, parse_number
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.operators.sieve import split_by_bloom_filter
from hoopledger.schemas import (
    BOX_SCORE_FIELDS,
    COUNT_COLUMNS,
    GAME_LOGS,
    OPTIONAL_FIELDS,
    Table,
)
from hoopledger.session import pickle_module_by_value
from hoopledger.sources.scratch import materialize_with_metrics
from hoopledger.sources.service import DEFAULT_POLICY, FetchPolicy, first_result_set

pickle_module_by_value(__name__)

FETCHED_RESPONSES = Table(
    "fetched_answers",
    {
        "player_id": "bigint",
        "attempts": "int",
        "outcome": "string",
        "request_id": "bigint",
        "row_count": "int",
        "headers": "array<string>",
        "entries": "array<variant>",
        "body": "string",
    },
    key=("player_id",),
)

REJECTED_RESPONSES = Table(
    "rejected_answers",
    {
        **FETCHED_RESPONSES.pick("request_id", "player_id"),
        "missing_columns": "array<string>",
        "body": "string",
    },
    key=("request_id",),
)

REJECTED_ENTRIES = Table(
    "rejected_entries",
    {"request_id": "bigint", "row_no": "int", "reason": "string", "entry": "string"},
    key=("request_id", "row_no"),
)

# Required variant type for each strictly typed column; dates and minutes are parsed from strings.
_CELL_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}


def accepted_answers(
    player_ids: DataFrame, calls: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one ``FETCHED_RESPONSES`` row per player, with outcome ``fetched``, ``empty`` or ``failed``.

    The first attempt that returns status 200 and a valid result set within the timeout is accepted. A player without
    one is marked as failed instead of raising, so a single outage does not fail the whole batch. The raw ``body`` is
    retained for quarantine only if a required header is missing.
    """
    attempts = top_n_per_key(
        _parse_responses(calls, policy), ["player_id"], ["turn"], policy.attempts
    )
    success_rank = when(isnotnull("row_count"), col("place"))
    first_success = attempts.groupBy("player_id").agg(
        F.min(success_rank).alias("attempts"),
        *(
            min_by(name, success_rank).alias(name)
            for name in ("request_id", "row_count", "headers", "entries", "body")
        ),
    )
    return _with_outcome(player_ids.join(first_success, "player_id", "left"), policy)


def accepted_in_place(
    player_ids: DataFrame, calls: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the same rows as ``accepted_answers``, counting calls first to avoid shuffling single-call responses."""
    player_ids, calls = (
        df.withColumn("player_id", col("player_id").cast("bigint"))
        for df in (player_ids, calls)
    )
    requested = player_ids.selectExpr("player_id", "1 AS asked", "0 AS made")
    counts = requested.union(calls.selectExpr("player_id", "0", "1"))
    totals = counts.groupBy("player_id").sum("asked", "made").toDF(*counts.columns)
    fallback_keys = totals.filter(
        f"player_id IS NULL OR asked != 1 OR made != 1 OR made > {policy.attempts}"
    )
    fallback_keys, metrics = materialize_with_metrics(fallback_keys.select("player_id"))
    (fallback_ids, _), (fallback_calls, single_calls) = (
        split_by_bloom_filter(df, fallback_keys, metrics["rows"])
        for df in (player_ids, calls)
    )
    has_result_set = isnotnull("row_count")
    single_responses = _parse_responses(single_calls, policy).withColumns(
        {
            "attempts": when(has_result_set, 1),
            "request_id": when(has_result_set, col("request_id")),
        }
    )
    return _with_outcome(single_responses, policy).union(
        accepted_answers(fallback_ids, fallback_calls, policy)
    )


def incomplete_responses(responses: DataFrame) -> DataFrame:
    """Return responses that are missing a required header, as ``REJECTED_RESPONSES`` rows."""
    incomplete = responses.withColumn("missing_columns", _missing_headers()).filter(
        "array_size(missing_columns) > 0"
    )
    return incomplete.select(*REJECTED_RESPONSES.columns)


def parse_entries(responses: DataFrame) -> DataFrame:
    """Explode complete responses into one row per entry: ``request_id``, ``row_no`` and the twenty typed columns.

    Cells are resolved by header name, so their order may differ between responses. An invalid entry has ``reason``
    set to ``bad_shape``, ``bad_date`` or ``bad_cell`` and its JSON text in ``entry``. One unparseable count may null
    out all counts in its entry.
    """
    complete = responses.filter(array_size(_missing_headers()) == 0)
    # array_position returns 0 for a missing optional header, which makes the index -1 and the cell null.
    indexed = complete.selectExpr(
        "request_id",
        "array_size(headers) AS width",
        "entries",
        *(
            f"CAST(array_position(headers, '{f.header}') - 1 AS int) AS {f.name}"
            for f in BOX_SCORE_FIELDS
        ),
    )
    cells = (
        indexed.selectExpr(
            "* EXCEPT (entries)", "posexplode(entries) AS (position, entry)"
        )
        .withColumn("cells", try_variant_get("entry", "$", "array<variant>"))
        .selectExpr(
            "request_id",
            "position + 1 AS row_no",
            "entry",
            "array_size(cells) <=> width AS well_shaped",
            *(f"get(cells, {name}) AS {name}" for name in GAME_LOGS.columns),
        )
    )
    read_types = {
        f.name: f.type if f.type in _CELL_TYPES else "string" for f in BOX_SCORE_FIELDS
    }
    non_count_types = {
        name: dtype for name, dtype in read_types.items() if name not in COUNT_COLUMNS
    }
    strict_fields = [f for f in BOX_SCORE_FIELDS if f.type in _CELL_TYPES]
    # Spark creates a new cast for every variant it reads, so parse the count columns together as one array.
    extracted = cells.selectExpr(
        "request_id",
        "row_no",
        "entry",
        "well_shaped",
        *(f"schema_of_variant({f.name}) AS {f.name}_kind" for f in strict_fields),
        *(
            f"try_variant_get({name}, '$', '{dtype}') AS {name}"
            for name, dtype in non_count_types.items()
        ),
        f"from_json(to_json(array({', '.join(COUNT_COLUMNS)})), 'array<int>') AS counts",
    )
    typed = extracted.withColumns(
        {
            "game_date": parse_game_date(col("game_date")),
            "minutes": parse_number(col("minutes")),
        }
        | {name: get("counts", index) for index, name in enumerate(COUNT_COLUMNS)}
    )
    has_bad_cell = " OR ".join(
        f"{f.name}_kind != if({f.name} IS NULL, 'VOID', '{_CELL_TYPES[f.type]}')"
        for f in strict_fields
    )
    reason = (
        when(~col("well_shaped"), "bad_shape")
        .when(isnull("game_date"), "bad_date")
        .when(expr(has_bad_cell), "bad_cell")
    )
    return typed.withColumn("reason", reason).selectExpr(
        "request_id",
        "row_no",
        *GAME_LOGS.columns,
        "reason",
        "if(reason IS NULL, NULL, to_json(entry)) AS entry",
    )


def _parse_responses(calls: DataFrame, policy: FetchPolicy) -> DataFrame:
    succeeded = (col("http_status") == 200) & (
        coalesce("elapsed_ms", lit(0)) <= 1000 * policy.timeout
    )
    bodies = calls.select(
        "player_id", "turn", "request_id", when(succeeded, col("body")).alias("body")
    )
    return _with_result_set(bodies).withColumns(
        {
            "row_count": array_size("entries"),
            "body": when(array_size(_missing_headers()) > 0, col("body")),
        }
    )


def _with_outcome(responses: DataFrame, policy: FetchPolicy) -> DataFrame:
    return responses.selectExpr(
        "player_id",
        f"coalesce(attempts, {policy.attempts}) AS attempts",
        "CASE WHEN row_count > 0 THEN 'fetched' WHEN row_count = 0 THEN 'empty' ELSE 'failed' END AS outcome",
        "request_id",
        "coalesce(row_count, 0) AS row_count",
        "headers",
        "entries",
        "body",
    )


def _with_result_set(calls: DataFrame) -> DataFrame:
    """Add ``headers`` and ``entries`` arrays from each body's first result set; both are null if there is none.

    Spark's parser handles nearly all bodies but rejects some valid JSON, such as duplicate keys or very long strings.
    Rejected bodies fall back to ``first_result_set``, so this step always agrees with the live client.
    """
    # Spark stops parsing after the first JSON value. Append a sentinel the body cannot spoof to detect trailing text.
    sentinel = xxhash64("body").cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    )
    is_fully_parsed = try_variant_get("_json", "$[1]", "string").eqNullSafe(sentinel)
    fallback_result = arrow_udf(
        _parse_result_sets, "headers array<string>, entries array<string>"
    )(when(~is_fully_parsed, col("body")))

    def extract_array(name: str, element_type: str, fallback: Column) -> Column:
        extracted = try_variant_get(
            "_json", f"$[0].resultSets[0].{name}", f"array<{element_type}>"
        )
        return when(is_fully_parsed, extracted).otherwise(fallback)

    array_columns = {
        "headers": extract_array("headers", "string", col("_reread.headers")),
        "entries": extract_array(
            "rowSet", "variant", transform("_reread.entries", try_parse_json)
        ),
    }
    has_result_set = isnotnull("headers") & isnotnull("entries")
    parsed = (
        calls.withColumn("_json", wrapped_json)
        .withColumn("_reread", fallback_result)
        .withColumns(array_columns)
    )
    return parsed.select(
        *calls.columns,
        *(when(has_result_set, col(name)).alias(name) for name in array_columns),
    )


def _parse_result_sets(bodies: pa.Array) -> pa.Array:
    result_sets = [
        result
        and (list(map(str, result["headers"])), list(map(json.dumps, result["rowSet"])))
        for result in map(first_result_set, bodies.to_pylist())
    ]
    return pa.array(
        result_sets,
        pa.struct({"headers": pa.list_(pa.string()), "entries": pa.list_(pa.string())}),
    )


def _missing_headers() -> Column:
    return array_except(
        lit([f.header for f in BOX_SCORE_FIELDS if f.name not in OPTIONAL_FIELDS]),
        "headers",
    )
