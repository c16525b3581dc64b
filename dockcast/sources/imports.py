"""Ingest documents from loosely typed JSON objects."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.parsing import (
    json_integer,
    parse_json_object,
    json_string,
    parse_integer,
)
from dockcast.operators.changes import FIELDS
from dockcast.schemas import DOCUMENT_SCHEMA
from dockcast.session import materialize
from dockcast.sources.catalog import KNOWLEDGE_BASE
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

log = logging.getLogger(__name__)

IMPORT_QUARANTINE = TableSpec(
    "import_quarantine", {"import_id": "bigint", "payload": "string"}, ("import_id",)
)


def parse_payloads(imports: DataFrame) -> DataFrame:
    """Parse each payload into typed fields. Only ``rejected`` rows, which are not JSON objects, keep their payload.

    A document without a ``given_id`` gets a deterministic ``id`` derived from its import, stable across retries.
    """
    document_expr = parse_json_object(
        "payload", ", ".join(f"{name}: string" for name in DOCUMENT_SCHEMA)
    )
    string_exprs = {name: json_string(f"document.{name}") for name in DOCUMENT_SCHEMA}
    return (
        imports.selectExpr("*", f"{document_expr} AS document")
        .selectExpr(
            "import_id",
            "payload",
            "document IS NULL AS rejected",
            f"nullif({string_exprs['id']}, '') AS given_id",
            f"coalesce({json_integer('document.week')}, {parse_integer(string_exprs['week'])}) AS week",
            *(
                f"{string_exprs[name]} AS {name}"
                for name in ("warehouse", "doc_type", "text")
            ),
        )
        .withColumn(
            "id",
            F.expr(
                "coalesce(given_id, concat_ws('-', 'import', string(import_id), md5(payload)))"
            ),
        )
        .withColumn("payload", F.expr("if(rejected, payload, NULL)"))
    )


def load_imports(store: Store, imports: DataFrame) -> DataFrame:
    """Replace the knowledge base with the latest import per id, quarantine rejects, and return each row's outcome."""
    parsed_df = materialize(parse_payloads(imports))
    latest_imports = (
        parsed_df.filter("NOT rejected")
        .groupBy("id")
        .agg(F.expr("max(import_id) AS import_id"))
    )
    report = parsed_df.drop("id").join(latest_imports, "import_id", "left")
    load_metrics = store.table(KNOWLEDGE_BASE).replace(report.filter("id IS NOT NULL"))
    quarantine_metrics = store.table(IMPORT_QUARANTINE).replace(
        parsed_df.filter("rejected")
    )
    log.info(
        "Imported %d documents into %s and quarantined %d",
        load_metrics["rows"],
        store.schema,
        quarantine_metrics["rows"],
    )
    outcome_expr = "CASE WHEN rejected THEN 'rejected' WHEN id IS NULL THEN 'superseded' ELSE 'loaded' END"
    return report.selectExpr(
        "import_id", f"{outcome_expr} AS outcome", "given_id", "id", *FIELDS
    )
