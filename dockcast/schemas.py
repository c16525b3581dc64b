"""Schemas of the jobs' input and output tables."""

from collections.abc import Iterable, Mapping

Columns = Mapping[str, str]

FORECAST_SCHEMA: Columns = {
    "week": "int",
    "warehouse": "string",
    "forecast": "int",
    "capacity": "int",
    "prev_forecast": "int",
    "change_pct": "double",
    "utilization": "double",
    "status": "string",
}

DOCUMENT_SCHEMA: Columns = {
    "id": "string",
    "week": "int",
    "warehouse": "string",
    "doc_type": "string",
    "text": "string",
}

# The document columns that a search can filter on.
FILTER_COLUMNS: Columns = {
    name: DOCUMENT_SCHEMA[name] for name in ("week", "warehouse", "doc_type")
}

# The document columns that a search returns, in output order.
HIT_COLUMNS = ("id", "text", "warehouse", "week", "doc_type")

_REQUEST_SCHEMA: Columns = {
    "question": "string",
    "num_results": "int",
    "filters": "struct<week: int, warehouse: string, doc_type: string>",
    "embedding": "array<float>",
}

INPUT_SCHEMAS: Mapping[str, Columns] = {
    "warehouses": {"warehouse": "string", "tier": "string"},
    "capacities": {"warehouse": "string", "capacity": "int"},
    "forecasts": {
        "revision_id": "bigint",
        "warehouse": "string",
        "week": "int",
        "forecast": "int",
        "issued_at": "timestamp_ntz",
    },
    "scenario_rules": {
        "rule_id": "bigint",
        "scenario": "string",
        "warehouse": "string",
        "week_offset": "int",
        "factor": "double",
    },
    "forecast_uploads": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "document_imports": {"import_id": "bigint", "payload": "string"},
    "kb_documents": DOCUMENT_SCHEMA,
    "kb_changes": {
        **DOCUMENT_SCHEMA,
        "change_type": "string",
        "version": "bigint",
        "committed_at": "timestamp_ntz",
    },
    "kb_vectors": {"id": "string", "embedding": "array<float>"},
    "questions": {"query_id": "bigint", **_REQUEST_SCHEMA},
    "search_log": {
        "request_id": "bigint",
        "asked_at": "timestamp_ntz",
        **_REQUEST_SCHEMA,
        "response": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def validate_filters(column_names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column is not a filterable document metadata column."""
    unsupported = sorted(set(column_names) - set(FILTER_COLUMNS))
    if unsupported:
        raise ValueError(
            f"Cannot filter on {', '.join(unsupported)}; choose from {', '.join(FILTER_COLUMNS)}."
        )
