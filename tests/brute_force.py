"""Brute-force nearest-neighbour search, used as ground truth in the search tests."""

from collections import Counter

import numpy as np

from tests.helpers import run_sql

DOCUMENTS = "FROM kb_documents JOIN kb_vectors USING (id)"


def direction(vector, dimension=64):
    values = np.array(() if vector is None else vector, float)
    is_valid = len(values) == dimension and np.isfinite(values).all() and values.any()
    return values / np.linalg.norm(values) if is_valid else None


class BruteForce:
    """``cosines`` maps each query ID to its candidates' cosine similarities, and ``best`` to its exact top-k hits."""

    def __init__(self, requests, documents, dimension=64):
        documents = [
            row
            for row in documents
            if direction(row["embedding"], dimension) is not None
        ]
        matrix = np.array([direction(row["embedding"], dimension) for row in documents])
        self.cosines = {}
        self.best = {}
        self.filtered = set()
        for request in requests:
            query_id, k = request["query_id"], request.get("num_results")
            vector = direction(request["embedding"], dimension)
            filters = {
                name: value
                for name, value in (request.get("filters") or {}).items()
                if value is not None
            }
            if vector is None:
                continue
            self.cosines[query_id] = {
                row["id"]: cosine
                for row, cosine in zip(documents, (matrix @ vector).round(6).tolist())
                if filters.items() <= row.items() and row["id"] != query_id
            }
            ranked = sorted(
                self.cosines[query_id].items(), key=lambda hit: (-hit[1], hit[0])
            )
            self.best[query_id] = ranked[: 5 if k is None else max(k, 0)]
            if filters:
                self.filtered.add(query_id)

    @classmethod
    def of_tables(cls, data_dir, requests_sql):
        return cls(
            run_sql(data_dir, requests_sql).to_pylist(),
            run_sql(data_dir, DOCUMENTS).to_pylist(),
        )

    def hits(self):
        return sorted(
            (query_id, rank, *hit)
            for query_id, top_k in self.best.items()
            for rank, hit in enumerate(top_k, 1)
        )

    def check(self, hits, recall, score_error=1e-9):
        """Validate sorted (query ID, rank, document ID, score) rows for completeness, ranking, scores and recall."""
        assert Counter(hit[0] for hit in hits) == {
            query_id: len(top_k) for query_id, top_k in self.best.items() if top_k
        }
        assert [hit[:2] for hit in hits] == [hit[:2] for hit in self.hits()]
        assert len({(query_id, doc_id) for query_id, _, doc_id, _ in hits}) == len(hits)
        assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
        assert all(
            abs(score - self.cosines[query_id][doc_id]) <= score_error
            for query_id, _, doc_id, score in hits
        )
        for is_filtered in (False, True):
            subset = [
                (query_id, doc_id)
                for query_id, _, doc_id, _ in hits
                if (query_id in self.filtered) == is_filtered
            ]
            n_in_top_k = sum(
                self.cosines[query_id][doc_id] >= self.best[query_id][-1][1]
                for query_id, doc_id in subset
            )
            assert n_in_top_k >= recall * len(subset)
