import io
import math
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dockcast.schemas import INPUT_SCHEMAS
from dockcast.sources.tables import Table

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    INPUT_SCHEMAS["questions"]["filters"]: pa.struct(
        {"week": pa.int32(), "warehouse": pa.string(), "doc_type": pa.string()}
    ),
}


def arrow_table(columns, rows):
    """Build an Arrow table from an input table name or column-to-type mapping. Missing trailing values are null."""
    columns = INPUT_SCHEMAS[columns] if isinstance(columns, str) else columns
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_df(spark, columns, rows):
    return spark.createDataFrame(arrow_table(columns, rows))


def write_tables(output_dir, **rows_by_table):
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_cols = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, wanted in zip(
        collect_sorted_rows(actual.select(sort_cols)),
        collect_sorted_rows(expected.select(sort_cols)),
    ):
        if got != wanted and not all(map(_values_match, got, wanted)):
            raise AssertionError(
                f"{dict(zip(sort_cols, got))} != {dict(zip(sort_cols, wanted))}"
            )


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table_name):
    """Simulate a job failure after the given table's new files are written but before they are committed."""
    original_commit = Table._commit

    def failing_commit(table, *args):
        if table.spec.name == table_name:
            raise SimulatedJobFailure(table_name)
        original_commit(table, *args)

    with mock.patch.object(Table, "_commit", failing_commit):
        yield
