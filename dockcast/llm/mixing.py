"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Targets are computed on an aggregate with one row per source. A seeded hash of each document then determines whether
it is sampled for its source's partial epoch, so texts are never sorted or grouped by source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.frames import temp_column_name
from dockcast.llm.words import WORD_PATTERN
from dockcast.operators.skew import running_sum, with_scans
from dockcast.session import materialize, materialize_measured

# Maximum size of a per-source table to broadcast. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 * 2**20


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` by weight across rows with ``weight`` and ``source_size``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until no
    source exceeds its cap. If all are capped, the targets sum to less than the budget. ``sources`` is read once per
    iteration.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap < weight * level
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


@dataclass(frozen=True)
class SourceMix:
    """Resamples a corpus to ``total_share`` times its word count, with at most ``max_epochs`` epochs per source.

    Each document is included once per full epoch in its source's target. For the remaining partial epoch, documents
    are sampled in seeded hash order as long as that brings the source closer to its target, so the error is at most
    half a document. Results are deterministic regardless of partitioning.

    Weights are ``source, weight`` rows, summed per source. Null is treated as a regular source. Sources with no words
    or no positive, finite weight are excluded. A null text has no words, and long texts are never truncated. Duplicate
    rows all count and are sampled or skipped together. Rows with a null id are hashed by their text.
    """

    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if not (
            0 <= self.total_share < float("inf") and 0 <= self.max_epochs < float("inf")
        ):
            raise ValueError(
                "The total share and the number of epochs must be finite and not negative."
            )

    def plan(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, source, size, source_size, target, copies`` and output word count, ``taken``."""
        doc_sizes = self._sizes(documents)
        quotas = self._quotas(doc_sizes, weights)
        with_quotas = doc_sizes.join(quotas, F.expr("source <=> quota_source"))
        return with_quotas.withColumn(
            "copies", _copy_count(F.col("quota"), F.col("draw"))
        ).selectExpr(
            "doc_id",
            "source",
            "size",
            "quota.source_size",
            "quota.target",
            "copies",
            "copies * size AS taken",
        )

    def apply(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated by its number of ``copies`` in :meth:`plan`."""
        key_col = temp_column_name()
        quota_col = temp_column_name()
        copy_col = temp_column_name()
        quotas = self._quotas(self._sizes(documents), weights).toDF(key_col, quota_col)
        copies = _copy_count(F.col(quota_col), self._draw)
        with_quotas = documents.join(
            quotas, F.col(self.source_col).eqNullSafe(F.col(key_col))
        )
        return with_quotas.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(key_col, quota_col, copy_col)

    @property
    def _draw(self) -> Column:
        fallback_text = F.when(F.col(self.id_col).isNull(), F.col(self.text_col))
        return F.xxhash64(F.lit(self.seed), self.id_col, fallback_text)

    def _sizes(self, documents: DataFrame) -> DataFrame:
        word_count = F.coalesce(
            F.regexp_count(self.text_col, F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        columns = F.col(self.id_col), F.col(self.source_col), word_count, self._draw
        return materialize(
            documents.select(*columns).toDF("doc_id", "source", "size", "draw")
        )

    def _quotas(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each ``quota_source`` with its ``quota``: size, target, full epochs and partial-epoch hash cutoff."""
        valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
        combined = doc_sizes.selectExpr("source", "size", "0D AS weight").union(
            valid_weights.selectExpr("source", "0L", "weight")
        )
        sources, metrics = materialize_measured(
            combined.groupBy("source")
            .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
            .selectExpr(
                "source AS quota_source",
                "source_size",
                "weight",
                "monotonically_increasing_id() AS number",
            ),
            words="nvl(sum(source_size), 0)",
            n_bytes="nvl(sum(nvl(octet_length(string(quota_source)), 0) + 100), 0)",
        )
        maybe_broadcast = (
            F.broadcast if metrics["n_bytes"] <= BROADCAST_BYTES else lambda df: df
        )
        targets = allocate_budget(
            sources, self.total_share * metrics["words"], self.max_epochs
        )
        targets = targets.withColumn(
            "epochs", F.expr("int(nvl(floor(try_divide(target, source_size)), 0))")
        )

        remainders = targets.selectExpr(
            "quota_source", "number", "target - epochs * source_size AS wanted"
        )
        sizes_by_hash = (
            doc_sizes.join(
                maybe_broadcast(remainders.filter("wanted > 0")),
                F.expr("source <=> quota_source"),
            )
            .groupBy("number", "wanted", "draw")
            .agg(F.sum("size").alias("size"))
        )
        cutoffs = (
            with_scans(sizes_by_hash, ["number"], ["draw"], reached=running_sum("size"))
            .filter("reached - size / 2 < wanted")
            .groupBy("number")
            .agg(F.max("draw").alias("last_draw"))
        )
        quota = "struct(source_size, target, epochs, last_draw) AS quota"
        return maybe_broadcast(
            materialize(
                targets.join(cutoffs, "number", "left").selectExpr(
                    "quota_source", quota
                )
            )
        )


def cycle_weights(
    documents: DataFrame, pattern: list[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point, nulls last."""
    sources = documents.select(F.col(source_col).alias("source")).distinct()
    sources = materialize(
        sources.selectExpr("source", "true AS corpus", "source IS NULL AS unnamed")
    )
    ranked = with_scans(
        sources, ["corpus"], ["unnamed", "source"], place=running_sum("1")
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def _copy_count(quota: Column, sample_hash: Column) -> Column:
    return quota["epochs"] + F.when(sample_hash <= quota["last_draw"], 1).otherwise(0)
