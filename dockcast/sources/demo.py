"""Synthetic warehouses and scenario rules for running the jobs at any scale without input tables."""

from pyspark.sql import DataFrame, SparkSession


def build_demo_network(
    spark: SparkSession, n_warehouses: int = 24
) -> tuple[DataFrame, DataFrame]:
    """Generate ``warehouses`` named Depot 1, Depot 2 and so on, and their ``scenario_rules``.

    Every eighth warehouse is large and the remaining even-numbered ones are medium. A promotion raises the forecast of
    every fifth warehouse by a third in the end week, and roadworks halve that of every seventh two weeks earlier.
    """
    warehouses = spark.range(1, n_warehouses + 1).selectExpr(
        "id", "concat('Depot ', id) AS warehouse"
    )
    tier_expr = "CASE WHEN id % 8 = 0 THEN 'large' WHEN id % 2 = 0 THEN 'medium' ELSE 'small' END AS tier"
    promotion = warehouses.filter("id % 5 = 0").selectExpr(
        "2 * id", "'promotion'", "warehouse", "0", "4D / 3"
    )
    roadworks = warehouses.filter("id % 7 = 0").selectExpr(
        "2 * id + 1", "'roadworks'", "warehouse", "-2", "0.5D"
    )
    rules = promotion.union(roadworks).toDF(
        "rule_id", "scenario", "warehouse", "week_offset", "factor"
    )
    return warehouses.selectExpr("warehouse", tier_expr), rules
