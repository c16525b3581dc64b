"""Compare the block-wise operators with window functions on skewed data where one key has over a third of the rows."""

import pytest

from dockcast.operators import skew
from dockcast.session import materialize
from tests.helpers import assert_same_rows, get_query_plan, settings

pytestmark = pytest.mark.usefixtures("large_plans")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 5 < 2, 50, pmod(hash(id), 100)) AS key",
        "xxhash64(id) AS position",
        "if(id % 7 = 0, NULL, pmod(hash(id, 1), 1000) - 500) AS value",
    )


def test_scans_match_window_functions(rows):
    scanned_df = skew.with_scans(
        rows,
        ["key"],
        ["position"],
        total=skew.running_sum("value"),
        peak=skew.running_max("value"),
        after=skew.next_value("position"),
    )
    window_clause = "OVER (PARTITION BY key ORDER BY position)"
    expected_exprs = [
        f"coalesce(sum(value) {window_clause}, 0) AS total",
        f"max(value) {window_clause} AS peak",
        f"lead(position) {window_clause} AS after",
    ]
    assert_same_rows(scanned_df, rows.selectExpr("*", *expected_exprs))


def test_scan_distributes_hot_key_across_partitions(rows):
    scanned_df = skew.with_scans(
        rows, ["key"], ["position"], total=skew.running_sum("value")
    )
    partitions_pdf = scanned_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()
    assert partitions_pdf[partitions_pdf.key == 50].task.nunique() > 1


def test_rows_are_numbered_without_gaps(rows):
    expected = rows.selectExpr("row_number() OVER (ORDER BY key, position) AS n", "*")
    assert_same_rows(skew.with_row_number(rows, ["key", "position"], "n"), expected)


def test_collect_and_concat_preserve_order(rows):
    expected = {}
    for key, _, value in sorted(rows.collect(), key=lambda row: row.position):
        expected.setdefault(key, []).extend([] if value is None else [value])
    collected_rows = skew.collect_ordered(
        rows, ["key"], ["position"], items="value"
    ).collect()
    concatenated_rows = skew.concat_ordered(
        rows, ["key"], ["position"], "'\\\n${x}", text="string(value)"
    ).collect()
    assert {row.key: row["items"] for row in collected_rows} == expected
    assert {row.key: row.text for row in concatenated_rows} == {
        key: "'\\\n${x}".join(map(str, v)) for key, v in expected.items()
    }
    assert sum(row.n_rows for row in collected_rows) == 3000


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, rows):
    lookup_df = spark.range(0, 100, 2).selectExpr("int(id) AS key", "id * id AS square")
    joined_df = skew.salted_left_join(rows, lookup_df, ["key"], spread_by="position")
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))
    partitions_pdf = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()
    assert partitions_pdf[partitions_pdf.key == 50].task.nunique() > 1


def test_adaptive_skew_join_splits_hot_key_before_aggregation_on_join_key(spark, rows):
    lookup_df = materialize(
        spark.range(100).selectExpr("int(id) AS key", "id * id AS square")
    )
    low_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, low_thresholds):
        skew_join_df, baseline_df = (
            joined_df.groupBy("key").max("position", "square")
            for joined_df in (
                skew.adaptive_skew_join(rows, lookup_df, ["key"]),
                rows.join(lookup_df, "key"),
            )
        )
        assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_query_plan(
        skew_join_df
    ) and "skew=true" not in get_query_plan(baseline_df)
