"""Decode the JSON responses in the log of an external search service.

A response is ``{"result": {"data_array": [[id, text, warehouse, week, doc_type, score], ...]}}``, best hit
first. A field that is missing or has the wrong type is decoded as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import let
from dockcast.functions.parsing import (
    json_integer,
    json_number,
    parse_json_object,
    json_string,
)

# The parser for each field of a hit, in the order the service sends the fields.
_HIT_FIELDS = {
    "id": json_string,
    "text": json_string,
    "warehouse": json_string,
    "week": json_integer,
    "doc_type": json_string,
    "score": json_number,
}
_HIT_SCHEMA = "struct<_items: array<struct<_scalar: string>>>"
_RESPONSE_SCHEMA = f"result: struct<_scalar: string, _items: string, data_array: struct<_items: array<{_HIT_SCHEMA}>>>"


def deduplicate_requests(search_log: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since a request can be delivered more than once."""
    return search_log.dropDuplicates(["request_id"])


def decode_requests(search_log: DataFrame) -> DataFrame:
    """Return one row per request, with a ``failed`` flag and a non-null array of ranked ``hits``."""
    fields_sql = ", ".join(
        parser(f"get(hit, {index})._scalar") + f" AS {name}"
        for index, (name, parser) in enumerate(_HIT_FIELDS.items())
    )
    response_expr = parse_json_object("response", _RESPONSE_SCHEMA, boxed=True)
    result_expr = let(
        "found",
        f"{response_expr}.result",
        "if(coalesce(found._scalar, found._items) IS NULL, found, NULL)",
    )
    rows_expr = (
        "transform(coalesce(result.data_array._items, array()), row -> row._items)"
    )
    hit_lambda = f"(hit, place) -> struct(place + 1 AS rank, {fields_sql})"
    return (
        deduplicate_requests(search_log)
        .selectExpr("* EXCEPT (response)", f"{result_expr} AS result")
        .selectExpr(
            "* EXCEPT (result)",
            "result IS NULL AS failed",
            f"transform({rows_expr}, {hit_lambda}) AS hits",
        )
    )


def decode_hits(search_log: DataFrame) -> DataFrame:
    """Return one row per request and hit, with ``request_id``, ``asked_at``, ``rank`` and the hit's fields."""
    # A plain explode would make Spark parse every response a second time, to filter out the empty ones early.
    return (
        decode_requests(search_log)
        .selectExpr("request_id", "asked_at", "inline_outer(hits)")
        .filter("rank IS NOT NULL")
    )


def with_response(requests: DataFrame) -> DataFrame:
    """Serialize the ``hits`` array into a JSON ``response`` column, for clients that expect the service's format."""
    fields_sql = ", ".join(f"cast(hit.{name} AS variant)" for name in _HIT_FIELDS)
    result_expr = f"struct(size(hits) AS row_count, transform(hits, hit -> array({fields_sql})) AS data_array)"
    return requests.withColumn(
        "response", F.expr(f"to_json(struct({result_expr} AS result))")
    )
