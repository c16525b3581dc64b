"""Persistent inverted file (IVF) vector index that is built once, then searched and updated without retraining."""

import math
import uuid
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.changes import compare
from dockcast.operators.skew import semi_join, adaptive_skew_join
from dockcast.schemas import FILTER_COLUMNS
from dockcast.search import exact
from dockcast.search.cells import Centres, TrainingSet, cluster_until_converged
from dockcast.search.index import MissingIndexError
from dockcast.search.scoring import Scoring
from dockcast.search.subcells import CELL_KEY, ProbeConfig
from dockcast.search.vectors import dense_array, normalize, positions_in, unit_rows
from dockcast.session import materialize, materialize_measured
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

CELL_VECTORS = TableSpec(
    "cell_vectors",
    {
        "id": "string",
        "cell": "int",
        "similarity": "double",
        "embedding": "array<float>",
    },
    ("id",),
    order=("cell", "id"),
)
CELL_CENTRES = TableSpec(
    "cell_centres",
    {"cell": "int", "n_vectors": "bigint", "centre": "array<double>"},
    ("cell",),
)

# Number of exact neighbours retrieved per sampled vector to calibrate the probe count at build time.
CALIBRATION_NEIGHBOURS = 50


class _NonEmptyCells(NamedTuple):
    """The ids (in ascending order) and centroids of the cells that were non-empty at build time."""

    numbers: np.ndarray
    means: np.ndarray


class CellIndex:
    """An IVF index backed by a store's ``cell_vectors`` and ``cell_centres`` tables.

    ``similarity`` is a vector's cosine similarity to its cell's centroid. Files hold contiguous cell ranges, so
    filtering on ``cell`` allows file skipping, and a large cell spans several files.
    """

    def __init__(self, store: Store) -> None:
        self.vectors = store.table(CELL_VECTORS)
        self.centre_table = store.table(CELL_CENTRES)
        self._spark = store.spark

    def build(
        self,
        vectors: DataFrame,
        n_cells: int | None = None,
        probing: ProbeConfig = ProbeConfig(),
    ) -> "CellIndex":
        """Cluster n valid vectors into ``n_cells`` cells (default ``ceil(sqrt(n))``) and overwrite the index."""
        corpus = TrainingSet.of(vectors.select("id", "embedding"))
        members = self.vectors.read().limit(0)
        centres = self.centre_table.read().limit(0)
        n_probes = 0
        if corpus.size:
            assignments, (sums, sizes) = cluster_until_converged(
                corpus, n_cells or math.isqrt(corpus.size - 1) + 1
            )
            cell_ids = np.flatnonzero(sizes)
            cells = _NonEmptyCells(cell_ids, sums[cell_ids] / sizes[cell_ids, None])
            members = self.vectors.arrange(assignments).withColumn(
                "similarity", self._similarity(cells)
            )
            centre_rows = pa.table(
                {
                    "cell": cell_ids,
                    "n_vectors": sizes[cell_ids],
                    "centre": dense_array(cells.means),
                }
            )
            centres = self._spark.createDataFrame(centre_rows)
            n_probes = _estimate_probe_count(assignments, cells, probing)
        metadata = {"build": uuid.uuid4().hex, "n_visits": n_probes}
        self.vectors.replace(members, metadata)
        self.centre_table.replace(centres, metadata)
        return self

    def centres(self) -> Centres:
        """Return the stored centroids for reuse in another search."""
        return Centres(self._spark, self._used_cells().means)

    def sync(self, vectors: DataFrame) -> Mapping[str, int]:
        """Sync the index to exactly these valid vectors and return the changed (``rows``) and ``deleted`` counts.

        Centroids stay fixed. New and changed vectors are assigned to the nearest one; the rest keep their cells.
        """
        cells = self._used_cells()
        diff = compare(self.vectors.read(), vectors, ["id"], ["embedding"]).drop(
            "before"
        )
        changes = materialize(diff.filter("change_type != 'unchanged'"))
        if not len(cells.numbers):
            if not changes.isEmpty():
                raise MissingIndexError(
                    f"{self.vectors.name} was built without vectors and has no cell to add to."
                )
            return {"rows": 0, "deleted": 0}
        centres = Centres(self._spark, cells.means)
        cell_ids = cells.numbers.astype(np.int32)

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(cell_ids[centres.nearest(unit_rows(embeddings))])

        assignments = changes.withColumn("cell", assign_cell("embedding")).withColumn(
            "similarity", self._similarity(cells)
        )
        return self.vectors.merge(assignments, deleted="change_type = 'delete'")

    def search(
        self,
        requests: DataFrame,
        documents: DataFrame,
        limits: exact.Limits = exact.Limits(),
    ) -> DataFrame:
        """Return approximate top-k hits (``query_id, rank, score, id, cell``) among the indexed ``documents``.

        Each request probes its nearest cells until it reaches both the calibrated probe count and k candidates. A cell
        is weighted by the fraction of its vectors that match the filters, so selective filters probe more cells.
        Only vectors in the probed cells are read. Filters and scores are exact.
        """
        cells = self._used_cells()
        requests, metrics = materialize_measured(
            exact.with_scope(requests), filter_sets=exact.FILTER_SETS
        )
        document_cells = materialize(
            documents.select("id", *FILTER_COLUMNS).join(
                self.vectors.read()["id", "cell"], "id"
            )
        )
        candidates = semi_join(
            exact.explode_scopes(document_cells, metrics["filter_sets"]),
            requests.select("scope"),
        )
        cell_stats = (
            candidates.groupBy(*CELL_KEY)
            .agg(F.expr("count(*) AS n"))
            .join(document_cells.groupBy("cell").count(), "cell")
            .groupBy("scope")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(cell, n, n / count AS share))) AS stock"
                )
            )
        )
        probe_cell = F.explode_outer(
            self._cells_to_visit(cells, self.vectors.notes["n_visits"])
        )
        requests_with_stats = adaptive_skew_join(
            requests, materialize(cell_stats), ["scope"]
        )
        probes = materialize(
            requests_with_stats.select(
                "query_id", "k", "embedding", "scope", probe_cell.alias("cell")
            )
        )
        probed_vectors = self.vectors.entries(probes.select("cell")).filter(
            "change_type != 'delete'"
        )
        members = semi_join(candidates, probes.select(*CELL_KEY)).join(
            probed_vectors["id", "embedding"], "id"
        )
        members = materialize(members.select(*CELL_KEY, "id", "embedding"))
        return exact.rank_hits(
            exact.in_tiles(probes, members, CELL_KEY, Scoring(("id", "cell")), limits)
        )

    def _used_cells(self) -> _NonEmptyCells:
        metadata = self.centre_table.notes
        if not metadata or metadata != self.vectors.notes:
            raise MissingIndexError(f"No build of {self.vectors.name} has finished.")
        centre_rows = self.centre_table.read().toArrow().sort_by("cell")
        means = (
            pc.list_flatten(centre_rows["centre"])
            .to_numpy()
            .reshape(len(centre_rows), -1 if len(centre_rows) else 0)
        )
        return _NonEmptyCells(centre_rows["cell"].to_numpy(), means)

    def _similarity(self, cells: _NonEmptyCells) -> Column:
        broadcast_centres = self._spark.sparkContext.broadcast(
            (cells.numbers, normalize(cells.means))
        )

        @F.arrow_udf("double")
        def compute_similarity(
            embeddings: pa.Array, assigned_cells: pa.Array
        ) -> pa.Array:
            cell_ids, unit_centres = broadcast_centres.value
            return pa.array(
                (
                    unit_rows(embeddings)
                    * unit_centres[np.searchsorted(cell_ids, assigned_cells)]
                ).sum(axis=1)
            )

        return compute_similarity("embedding", "cell")

    def _cells_to_visit(self, cells: _NonEmptyCells, n_probes: int) -> Column:
        centres = Centres(self._spark, cells.means)
        cell_ids = cells.numbers

        @F.arrow_udf("array<int>")
        def select_probe_cells(
            embeddings: pa.Array, k_values: pa.Array, cell_stats: pa.Array
        ) -> pa.Array:
            probe_cells = []
            for vector, k, stats in zip(
                unit_rows(embeddings), k_values.to_pylist(), cell_stats
            ):
                candidate_cells, counts, fractions = (
                    field.to_numpy() for field in stats.values.flatten()
                )
                order = np.argsort(
                    -centres.cosines(vector)[
                        np.searchsorted(cell_ids, candidate_cells)
                    ],
                    kind="stable",
                )
                last_index = max(
                    counts[order].cumsum().searchsorted(k),
                    fractions[order].cumsum().searchsorted(n_probes),
                )
                probe_cells.append(candidate_cells[order[: last_index + 1]])
            return pa.array(probe_cells, pa.list_(pa.int32()))

        return select_probe_cells("embedding", "k", "stock")


def _estimate_probe_count(
    assignments: DataFrame, cells: _NonEmptyCells, probing: ProbeConfig
) -> int:
    """Estimate the probe count needed to reach the target ``recall``, using exact neighbours of sampled vectors."""
    sample = assignments.orderBy(F.xxhash64("id")).limit(probing.trial_requests)
    requests = sample.selectExpr(
        "id AS query_id", f"{CALIBRATION_NEIGHBOURS} AS k", "embedding"
    ).toArrow()
    hits = exact.rank_hits(
        exact.broadcast_search(requests, assignments, Scoring(("id", "cell")))
    ).toArrow()
    request_indices = positions_in(hits["query_id"], requests["query_id"])
    cell_indices = np.searchsorted(cells.numbers, hits["cell"])
    unit_centres, ranks = normalize(cells.means), []
    for i, vector in enumerate(unit_rows(requests["embedding"].combine_chunks())):
        distances = -unit_centres @ vector
        ranks.append(
            np.searchsorted(
                np.sort(distances),
                distances[cell_indices[request_indices == i]],
                side="right",
            )
        )
    return int(np.quantile(np.concatenate(ranks), probing.recall, method="higher"))
