"""Split oversized cells recursively, so that each request scans only a few small cells.

Leaders are sampled from an oversized cell and each member is assigned to the nearest one; requests are routed to
their nearest leaders (cluster pruning; Chierichetti et al., 2007). Both steps are nearest-neighbour joins
within the cell, so nothing below the top level is collected or broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.draws import uniform_fraction
from dockcast.operators.skew import semi_join, adaptive_skew_join
from dockcast.search import exact
from dockcast.search.scoring import Scoring
from dockcast.session import materialize, materialize_measured

CELL_KEY = ["scope", "cell"]
# Sentinel cell id for all documents in a scope that is searched exhaustively.
WHOLE_SCOPE = -1

_MIN_PROBES = 4
_MIN_SUBCELLS = 16
# Depth limit for vectors that are too similar to separate; their cell falls back to a tiled search.
_MAX_LEVELS = 4
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class ProbeConfig:
    """Configuration for approximate search.

    ``recall`` is the target recall at each level, ``fan_out`` the maximum number of subcells per split, and
    ``crowded`` the cell size above which a cell is split. The probe count needed to reach that recall is calibrated
    on ``trial_requests`` filtered requests and as many unfiltered ones, using their top ``trial_results`` exact
    hits. Requests for more than ``largest_k`` hits use a separate exact search; up to the default limit,
    Spark can prune the copies of a vector before the shuffle.
    """

    recall: float = 0.98
    fan_out: int = 1_024
    crowded: int = 8_192
    trial_requests: int = 128
    trial_results: int = 200
    largest_k: int = 1_000
    limits: exact.Limits = exact.Limits()

    def cells_needed(self, trial_hits: pa.Table) -> int:
        """Return the number of cells to probe for both filtered and unfiltered trials to reach the target recall."""
        ranks = trial_hits["rank"].to_numpy()
        # A request always probes at least k cells.
        ranks = np.where(ranks > trial_hits["k"].to_numpy(), ranks, 0)
        has_filters = trial_hits["scope"].to_numpy() != exact.NO_FILTERS
        groups = (
            group for group in (ranks[has_filters], ranks[~has_filters]) if len(group)
        )
        return max(
            [
                _MIN_PROBES,
                *(
                    int(np.quantile(group, self.recall, method="higher"))
                    for group in groups
                ),
            ]
        )


def split_oversized_cells(
    requests: DataFrame,
    routes: DataFrame,
    members: DataFrame,
    trial_hits: pa.Table,
    probing: ProbeConfig,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells and return the new routes and members. A route is a request with a ``cell`` to probe."""
    exact_hits = members.sparkSession.createDataFrame(trial_hits.drop_columns("rank"))
    for level in range(_MAX_LEVELS):
        cell_sizes = members.groupBy(*CELL_KEY).agg(
            F.expr("count(*) AS n_members"), F.expr("min(xxhash64(id)) AS lowest")
        )
        oversized, metrics = materialize_measured(
            cell_sizes.filter(
                f"n_members > {probing.crowded} AND cell != {WHOLE_SCOPE}"
            )
        )
        if not metrics["rows"]:
            break
        members, leaders = _divide(members, oversized, level, probing)
        affected_routes = adaptive_skew_join(routes, oversized, CELL_KEY, "left_semi")

        trial_routes = semi_join(affected_routes, exact_hits.select("query_id"))
        ranked_subcells = _nearest_subcells(
            trial_routes, leaders, str(_UNLIMITED), probing
        )
        ranks = exact_hits.join(members, ["scope", "id"]).join(
            ranked_subcells, ["query_id", "cell"]
        )
        n_probes = probing.cells_needed(ranks.select("k", "scope", "rank").toArrow())

        subcell_routes = _nearest_subcells(
            affected_routes, leaders, f"greatest(k, {n_probes})", probing
        ).drop("rank")
        routes = materialize(
            routes.join(oversized, CELL_KEY, "left_anti").unionByName(
                requests.join(subcell_routes, "query_id")
            )
        )
    return routes, members


def _divide(
    members: DataFrame, crowded: DataFrame, level: int, probing: ProbeConfig
) -> tuple[DataFrame, DataFrame]:
    """Reassign members of oversized cells to subcells. Return all members and the leaders of non-empty subcells."""
    affected_members = adaptive_skew_join(members, crowded, CELL_KEY)
    sample_rate = (
        f"least({probing.fan_out} / n_members, {_MIN_SUBCELLS} / {probing.crowded})"
    )
    leaders = materialize(
        affected_members.withColumn("draw", uniform_fraction(level, "leader", "id"))
        .filter(f"draw < {sample_rate} OR xxhash64(id) = lowest")
        .selectExpr(*CELL_KEY, "id", "embedding", f"xxhash64({level}, id) AS subcell")
    )
    member_queries = affected_members.selectExpr(
        "scope || id AS query_id", *CELL_KEY, "embedding"
    )
    assignments = _nearest_subcells(member_queries, leaders, "1", probing).selectExpr(
        "query_id", "cell AS subcell"
    )
    updated_members = materialize(
        members.join(assignments, F.expr("query_id = scope || id"), "left").selectExpr(
            "scope", "coalesce(subcell, cell) AS cell", "id", "embedding"
        )
    )
    return updated_members, semi_join(
        leaders, updated_members.selectExpr("scope", "cell AS subcell")
    )


def _nearest_subcells(
    queries: DataFrame, leaders: DataFrame, count: str, probing: ProbeConfig
) -> DataFrame:
    """Return each query's ``count`` nearest subcells across all of its cells, as ``cell`` and ``rank``."""
    requests = queries.withColumn("k", F.expr(count))
    hits = exact.in_tiles(
        requests, leaders, CELL_KEY, Scoring(("id", "subcell")), probing.limits
    )
    return exact.rank_hits(hits).selectExpr("query_id", "rank", "subcell AS cell")
