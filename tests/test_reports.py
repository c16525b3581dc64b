"""Test the reports against hand-calculated results for a three-warehouse network.

Week               1     2     3     4     5
A, capacity 100   80   120   105    60    95
B, capacity 200  100   100     -   230   140
C, capacity  50   20    40    10
"""

import json
from datetime import datetime

import pytest

from dockcast.analytics import queries
from tests.helpers import collect_sorted_rows, write_tables

SERIES = {
    "A": {1: 80, 2: 120, 3: 105, 4: 60, 5: 95},
    "B": {1: 100, 2: 100, 4: 230, 5: 140},
    "C": {1: 20, 2: 40, 3: 10},
}

# Report name -> (columns to compare, filter condition, expected rows).
EXPECTED = {
    "over_capacity_warehouses": (
        "warehouse week excess_units status",
        "true",
        [
            ("A", 2, 20, "critical_overflow"),
            ("A", 3, 5, "overflow"),
            ("B", 4, 30, "critical_overflow"),
        ],
    ),
    "capacity_risk_watchlist": (
        "warehouse week projected reason",
        "true",
        [("A", 5, 130, "both"), ("C", 2, 60, "rising")],
    ),
    "overflow_drivers": (
        "warehouse week structural_units swing_units scenario_units",
        "true",
        [("A", 3, -5, 10, 0), ("B", 4, -80, 110, 0), ("C", 2, -30, 20, 40)],
    ),
    "surplus_capacity": (
        "warehouse n_weeks weeks_under spare_units last_week_under",
        "true",
        [("A", 5, 1, 40, 4), ("B", 4, 2, 200, 2), ("C", 3, 2, 70, 3)],
    ),
    "warehouse_profile": (
        "warehouse weeks_over mean_utilization peak_utilization peak_week",
        "true",
        [("A", 2, 0.92, 1.2, 2), ("B", 1, 0.7125, 1.15, 4), ("C", 0, 1.4 / 3, 0.8, 2)],
    ),
    "overflow_streaks": (
        "warehouse first_week last_week n_weeks excess_units peak_week",
        "true",
        [("A", 2, 3, 2, 25, 2), ("B", 4, 4, 1, 30, 4)],
    ),
    "backlog_carryover": (
        "week backlog_in handled backlog_out",
        "warehouse = 'A'",
        [
            (1, 0, 80, 0),
            (2, 0, 100, 20),
            (3, 20, 100, 25),
            (4, 25, 85, 0),
            (5, 0, 95, 0),
        ],
    ),
    "network_trend": (
        "week total_forecast total_capacity change_pct avg_10_weeks",
        "week <= 4",
        [
            (1, 200, 350, None, 200),
            (2, 260, 350, 0.3, 230),
            (3, 115, 150, -45 / 160, 575 / 3),
            (4, 290, 300, -3 / 7, 216.25),
        ],
    ),
    "top_utilized_warehouses": (
        "rank warehouse",
        "week = 2",
        [(1, "A"), (2, "C"), (3, "B")],
    ),
    "tier_week_totals": (
        "grain tier total_forecast total_capacity n_critical n_overflow n_high n_normal",
        "week IS NULL",
        [
            ("tier", "large", 570, 800, 1, 0, 0, 3),
            ("tier", "small", 530, 650, 1, 1, 1, 5),
            ("total", None, 1100, 1450, 2, 1, 1, 8),
        ],
    ),
    "seasonal_profile": (
        "tier n_forecasts seasonal_index",
        "week_of_year = 1",
        [("large", 1, 100 / 142.5), ("small", 2, (80 / 92 + 60 / 70) / 2)],
    ),
    "status_transitions": (
        "to_status n_transitions share",
        "from_status = 'normal'",
        [("critical_overflow", 1, 0.2), ("high", 1, 0.2), ("normal", 3, 0.6)],
    ),
    "scenario_impact": (
        "scenario week n_warehouses base_units scenario_units newly_over relieved",
        "true",
        [("divert", 2, 2, 160, 140, 1, 1)],
    ),
    "scenario_stress_test": (
        "factor_pct total_forecast n_over n_near n_under excess_units",
        "week = 1 AND factor_pct IN (60, 150)",
        [(60, 120, 0, 0, 3, 0), (150, 300, 1, 0, 1, 20)],
    ),
    "overflow_rebalancing": (
        "week sender receiver units",
        "true",
        [(2, "A", "B", 20), (3, "A", "C", 5), (4, "B", "A", 30)],
    ),
    "forecast_feed_audit": (
        "outcome n_rows n_warehouses",
        "true",
        [
            ("bad_forecast", 1, 1),
            ("repeated", 1, 1),
            ("superseded", 1, 1),
            ("used", 12, 3),
        ],
    ),
    "forecast_gaps": (
        "warehouse first_missing last_missing n_weeks",
        "true",
        [("B", 3, 3, 1)],
    ),
    "forecast_revision_drift": (
        "n_weeks n_revisions weeks_changed drift bias verdict_flips",
        "warehouse = 'A'",
        [(5, 6, 1, 30 / 430, 30 / 430, 1)],
    ),
    "document_coverage": (
        "week n_forecasts n_undescribed n_over n_over_undescribed n_orphans",
        "week IN (2, 3)",
        [(2, 3, 2, 1, 0, 0), (3, 2, 2, 1, 1, 1)],
    ),
    "index_audit": ("id problem", "true", [("b3", "missing"), ("gone", "orphan")]),
    "grounded_hits": (
        "rank forecast utilization status",
        "request_id = 1",
        [(1, 120, 1.2, "critical_overflow"), (2, None, None, None)],
    ),
    "retrieval_coverage": (
        "n_hits n_over n_found hit_precision hit_recall",
        "week = 2",
        [(3, 1, 1, 1 / 3, 1)],
    ),
    "stale_hits": (
        "request_id id reason version lag_seconds",
        "true",
        [(2, "a2", "outdated", 7, 1_800)],
    ),
    "retrieval_reach": (
        "n_requests n_hits distinct_documents distinct_warehouses",
        "true",
        [(2, 4, 2, 2)],
    ),
    "frequent_questions": ("wording n_requests", "true", [("who is full", 2)]),
}


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    forecast_rows = [
        (name, week, units)
        for name, series in SERIES.items()
        for week, units in series.items()
    ]
    documents = [
        ("a2", 2, "A", "warehouse", "Full."),
        ("b3", 3, "B", "warehouse", "Closed."),
    ]
    # Synthetic searches: one before and one after the first document is updated.
    hits = [
        [id, text, warehouse, week, doc_type, 0.5]
        for id, week, warehouse, doc_type, text in documents
    ]
    response = json.dumps({"result": {"data_array": hits}})
    return write_tables(
        tmp_path_factory.mktemp("network"),
        forecasts=[
            (1, "A", 2, 90),
            (1, "A", 2, 90),
            (99, "B", 3, -1),
            *((n, *row) for n, row in enumerate(forecast_rows, 10)),
        ],
        capacities=[("A", 100), ("B", 200), ("C", 50)],
        warehouses=[("A", "small"), ("B", "large"), ("C", None)],
        scenario_rules=[(1, "divert", "A", -50, 0.5), (2, "divert", "C", -50, 2.0)],
        kb_documents=documents,
        kb_vectors=[("a2", [1.0] * 64), ("gone", [1.0] * 64)],
        kb_changes=[
            (
                "a2",
                2,
                "A",
                "warehouse",
                "Very full.",
                "update",
                7,
                datetime(2030, 1, 1, 9, 30),
            )
        ],
        search_log=[
            (1, datetime(2030, 1, 1, 9), "Who is full?", 5, None, None, response),
            (2, datetime(2030, 1, 1, 10), "who is  FULL", 5, None, None, response),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, network_dir, name):
    columns, condition, expected = EXPECTED[name]
    result = (
        getattr(queries, name)(spark, network_dir)
        .filter(condition)
        .select(*columns.split())
    )
    assert collect_sorted_rows(result) == [pytest.approx(row) for row in expected]


def test_detects_anomalies_against_trailing_median(spark, tmp_path):
    series = [100, 102, 98, 101, 99, 150, 119, 10]
    input_dir = write_tables(
        tmp_path,
        forecasts=[(week, "A", week, units) for week, units in enumerate(series, 1)],
    )
    anomalies = queries.forecast_anomalies(spark, input_dir).select(
        "week", "usual", "spread", "kind"
    )
    assert collect_sorted_rows(anomalies) == [(6, 100, 1, "spike"), (8, 101, 2, "drop")]
