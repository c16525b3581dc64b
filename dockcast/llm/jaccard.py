"""Exact Jaccard similarity self-join on documents' word shingles, using R-trees of count vectors.

1. Group documents with identical shingle sets and keep the lowest id of each group as its representative.
2. Partition the sets into cells with one tree each, because a single tree over the corpus would prune poorly. Sets
   that share too few shingles with the rest of the corpus are dropped. Each remaining set is indexed in one home cell
   and probes a few others, chosen by prefix filtering on its rarest shingles so that no similar pair is missed.
3. Pack each cell's sets into pages of bounded size. The table of page bounding boxes is the top level of the tree:
   a set probes a page only if the box's upper bound on similarity meets the threshold.
4. Each task loads the subtree for one page, probes it with a bounded number of sets, and verifies the candidate pairs
   exactly. A large cluster of near-duplicates is thus spread over many tasks, and its pairs need not be materialized.

No step is approximate, except that shingles are compared by 64-bit hashes. Aggregates are materialized before being
joined back on their key, because only then can Spark split a skewed key in that join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.components import connected_components, find_component_roots
from dockcast.llm.count_tree import (
    N_TOKEN_BUCKETS,
    CountTree,
    count_vector,
    intersection_sizes,
    meets_jaccard_threshold,
)
from dockcast.llm.frames import filter_by_ids, deduplicate_by_id
from dockcast.llm.words import (
    Words,
    limit_arrow_batch_size,
    sizes_to_offsets,
    split_batches,
    window_hashes,
)
from dockcast.operators.skew import running_sum, with_scans
from dockcast.session import Scratch, materialize

# The tile for the self-join of a page's members. Probe sets from other pages go to tiles 0, 1, ...
_HOME_TILE = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and are never truncated. A text with fewer than
    ``width`` words forms a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Ids must be integers. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the
    greatest text. Other columns are ignored.

    ``page_shingles`` and ``page_sets`` are approximate limits on the size of a page. Neither affects the results.
    """

    width: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    page_shingles: int = 1_000_000
    page_sets: int = 1_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1."
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id, n_shingles, component_id, n_links``.

        ``component_id`` is the lowest id in its connected component, and ``n_links`` counts its direct matches.
        """
        with Scratch(documents.sparkSession) as scratch:
            members, tiles = self._classes_and_tiles(documents, scratch)
            forests = scratch.materialize(
                _apply_per_tile(
                    tiles,
                    lambda tile: _build_spanning_forest(tile, self._fraction),
                    "node long, root long, n_links long",
                )
            )
            roots = connected_components(forests.select("node", "root"), scratch)
            linked_nodes = (
                forests.groupBy("node")
                .agg(F.sum("n_links").alias("n_links"))
                .join(roots, "node")
            )
            return materialize(
                members.join(
                    scratch.materialize(linked_nodes),
                    F.expr("representative = node"),
                    "left",
                ).selectExpr(
                    "doc_id",
                    "size AS n_shingles",
                    "coalesce(root, representative) AS component_id",
                    "copies - 1 + coalesce(n_links, 0) AS n_links",
                )
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and a mapping from documents to representatives.

        The pairs have ``left_id < right_id`` and ``jaccard``, where each id represents a group of identical sets.
        The mapping has ``doc_id, representative``.
        """
        with Scratch(documents.sparkSession) as scratch:
            members, tiles = self._classes_and_tiles(documents, scratch)
            schema = "left_id long, right_id long, jaccard double"
            similar_pairs = _apply_per_tile(
                tiles, lambda tile: _build_pairs_table(tile, self._fraction), schema
            )
            return materialize(similar_pairs), materialize(
                members.select("doc_id", "representative")
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the lowest id in each component, with all its columns."""
        duplicate_ids = (
            self.components(documents).filter("doc_id != component_id").select("doc_id")
        )
        return filter_by_ids(
            deduplicate_by_id(documents, self.id_col, self.text_col),
            self.id_col,
            duplicate_ids,
            keep=False,
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _least_overlap(self) -> Column:
        """The minimum overlap that a set of ``size`` shingles needs to meet the threshold."""
        numerator, denominator = self._fraction.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _classes_and_tiles(
        self, documents: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        limit_arrow_batch_size(documents.sparkSession)
        texts = documents.select(
            F.col(self.id_col).cast("long").alias("doc_id"),
            F.col(self.text_col).alias("text"),
        )
        texts = deduplicate_by_id(texts, "doc_id", "text")
        with Scratch(documents.sparkSession) as sketch_scratch:
            schema = "doc_id long, size long, digest binary, witnesses array<long>"
            sketches = sketch_scratch.materialize(
                texts.mapInArrow(self._sketch, schema)
            )
            members = scratch.materialize(
                _group_identical_sets(sketches, sketch_scratch)
            )
            candidates = scratch.materialize(self._without_loners(members, sketches))
        candidate_texts = filter_by_ids(texts, "doc_id", candidates.select("doc_id"))
        schema = "doc_id long, size long, counts array<int>, shingles array<long>"
        sets = scratch.materialize(candidate_texts.mapInArrow(self._describe, schema))
        tile_assignments = self._seats(
            sets, scratch.materialize(self._routes(sets, scratch)), scratch
        )
        return members, tile_assignments.join(sets.join(candidates, "doc_id"), "doc_id")

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's size, digest and ``witnesses``, a sample of its shingles from a fixed hash range."""
        # Sample 1.5 times the fraction of shingles that may be unshared, enough to prune nearly every isolated set.
        sample_rate = min(1.0, max(0.05, 1.5 * (1 - self.threshold)))
        max_sampled_hash = int(sample_rate * 2**64) - 2**63 - 1
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "witnesses": _to_list_array(
                        [tokens[tokens <= max_sampled_hash] for tokens in sets]
                    ),
                }
            )

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "counts": _to_list_array([count_vector(tokens) for tokens in sets]),
                    "shingles": _to_list_array(sets),
                }
            )

    def _without_loners(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the representatives that may have a match, pruning those with too many unshared sampled shingles."""
        duplicate_ids = members.filter("doc_id != representative").select("doc_id")
        unshared_counts = (
            filter_by_ids(sketches, "doc_id", duplicate_ids, keep=False)
            .select("doc_id", F.explode("witnesses").alias("shingle"))
            .groupBy("shingle")
            .agg(F.expr("count(*) AS n_sets"), F.expr("min(doc_id) AS doc_id"))
            .filter("n_sets = 1")
            .groupBy("doc_id")
            .agg(F.expr("count(*) AS n_unshared"))
        )
        groups = members.filter("doc_id = representative AND size > 0").join(
            unshared_counts, "doc_id", "left"
        )
        return groups.filter(
            F.expr("size - nvl(n_unshared, 0)") >= self._least_overlap
        ).select("doc_id", "copies")

    def _routes(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign blocking keys (``anchors``) so that any two similar sets share one. The lowest is the ``home`` cell.

        This is prefix filtering: with shingles in a global order, rarest first, the first shingle that two similar
        sets share is followed in both by the rest of their overlap. Each shingle early enough to qualify contributes
        an anchor, the lowest id among the sets that contain it. Boilerplate sorts last, so it contributes few anchors.
        """
        shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
        frequencies = shingles.groupBy("shingle").agg(
            F.expr("count(*) AS n_sets"), F.expr("min(doc_id) AS anchor")
        )
        shared_shingles = scratch.materialize(frequencies.filter("n_sets > 1"))
        anchor_counts = (
            shingles.join(shared_shingles, "shingle")
            .groupBy("doc_id", "n_sets", "anchor")
            .count()
        )
        suffix_size = F.sum("count").over(
            Window.partitionBy("doc_id").orderBy(F.desc("n_sets"), F.desc("anchor"))
        )
        return (
            anchor_counts.withColumn("from_here", suffix_size)
            .join(sets.select("doc_id", "size"), "doc_id")
            .filter(F.col("from_here") >= self._least_overlap)
            .groupBy("doc_id")
            .agg(
                F.collect_set("anchor").alias("anchors"), F.min("anchor").alias("home")
            )
        )

    def _seats(self, sets: DataFrame, routes: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign sets to ``cell, page, tile`` groups, either as an indexed ``member`` of the page or as a probe."""
        weight = f"greatest(size, {max(1, self.page_shingles // self.page_sets)})"
        points = sets.select("doc_id", "size", "counts").join(
            routes.select("doc_id", "home"), "doc_id"
        )
        points = with_scans(
            points, ["home"], ["size", "doc_id"], filled=running_sum(weight)
        )
        own_page = F.expr(f"(filled - {weight}) div {self.page_shingles}")
        points = scratch.materialize(points.withColumn("own_page", own_page))
        members = points.selectExpr(
            "home AS cell", "own_page AS page", "doc_id", "size", "counts"
        )

        overlap_bound = "aggregate(zip_with(counts, upper, (a, b) -> least(a, b)), 0L, (sum, n) -> sum + n)"
        # Sets only probe earlier pages, so each pair is compared once.
        probes = scratch.materialize(
            _assign_probe_cells(routes)
            .join(points, "doc_id")
            .join(_bounding_boxes(members), "cell")
            .filter("cell < home OR page < own_page")
            .withColumn("bound", F.least("largest", F.expr(overlap_bound)))
            .filter(
                meets_jaccard_threshold(
                    self._fraction,
                    F.col("bound"),
                    F.col("size"),
                    F.greatest("bound", "smallest"),
                )
            )
            .select("cell", "page", "doc_id", "size")
        )
        n_tiles = F.expr(f"ceil(sum({weight}) / {self.page_shingles}) AS n_tiles")
        tile_counts = scratch.materialize(probes.groupBy("cell", "page").agg(n_tiles))
        probes = probes.join(tile_counts, ["cell", "page"]).selectExpr(
            "cell",
            "page",
            "pmod(xxhash64(doc_id), n_tiles) AS tile",
            "doc_id",
            "false AS member",
        )
        members = members.join(tile_counts, ["cell", "page"], "left").selectExpr(
            "cell",
            "page",
            f"explode(sequence({_HOME_TILE}, nvl(n_tiles, 0) - 1)) AS tile",
            "doc_id",
            "true AS member",
        )
        return members.unionByName(probes)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    shingle_hashes = window_hashes(words.hashes(), words.offsets, width).view(np.int64)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        tokens = np.sort(
            shingle_hashes[start : max(end - width + 1, min(start + 1, end))]
        )
        is_first = np.ones(len(tokens), bool)
        is_first[1:] = tokens[1:] != tokens[:-1]
        sets.append(tokens[is_first])
    return sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _group_identical_sets(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each document's ``representative`` and group size (``copies``). Empty sets are not grouped."""
    duplicate_groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.expr("min(doc_id) AS lowest"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    return sketches.join(
        scratch.materialize(duplicate_groups), "digest", "left"
    ).selectExpr(
        "doc_id", "size", "nvl(lowest, doc_id) AS representative", "nvl(n, 1) AS copies"
    )


def _assign_probe_cells(routes: DataFrame) -> DataFrame:
    """Return the cells each set probes: the home cells, up to its own, of the sets it shares an anchor with."""
    doc_anchors = routes.select("doc_id", "home", F.explode("anchors").alias("anchor"))
    anchor_cells = doc_anchors.selectExpr("anchor", "home AS cell").distinct()
    return (
        doc_anchors.join(anchor_cells, "anchor")
        .filter("cell <= home")
        .select("doc_id", "cell")
        .distinct()
    )


def _bounding_boxes(members: DataFrame) -> DataFrame:
    expand_box = "(box, point) -> zip_with(box, point, (a, b) -> greatest(a, b))"
    return members.groupBy("cell", "page").agg(
        F.expr(
            f"aggregate(collect_list(counts), array_repeat(0, {N_TOKEN_BUCKETS}), {expand_box}) AS upper"
        ),
        F.expr("min(size) AS smallest"),
        F.expr("max(size) AS largest"),
    )


def _apply_per_tile(tiles: DataFrame, func, schema: str) -> DataFrame:
    return tiles.groupBy("cell", "page", "tile").applyInArrow(func, schema)


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarities of the pairs in a tile that meet the threshold."""
    counts = (
        tile["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_TOKEN_BUCKETS)
    )
    is_member = tile["member"].to_numpy()
    sizes = tile["size"].to_numpy()
    tree = CountTree(counts, np.flatnonzero(is_member))
    if tile["tile"][0].as_py() == _HOME_TILE:
        pairs = tree.candidates(np.flatnonzero(is_member), threshold)
        left, right = pairs[:, pairs[0] < pairs[1]]
    else:
        left, right = tree.candidates(np.flatnonzero(~is_member), threshold)
    overlap = intersection_sizes(tile["shingles"].combine_chunks(), left, right)
    is_match = meets_jaccard_threshold(threshold, overlap, sizes[left], sizes[right])
    return (
        left[is_match],
        right[is_match],
        (overlap / (sizes[left] + sizes[right] - overlap))[is_match],
    )


def _build_pairs_table(tile: pa.Table, threshold: Fraction) -> pa.Table:
    left, right, jaccard = _find_similar_pairs(tile, threshold)
    left_ids, right_ids = np.sort(
        tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0
    )
    return pa.table({"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard})


def _build_spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Reduce a tile's pairs to one row per matched set, with its root in the tile and its matching document count."""
    left, right, _ = _find_similar_pairs(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[find_component_roots(len(ids), left, right)]
    return pa.table(
        {"node": ids, "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)
