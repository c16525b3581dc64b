"""Character-level variable-order Markov models of accepted and rejected strings, stored as DataFrames.

Character probabilities use Witten-Bell smoothing to interpolate over contexts of zero to ``order`` characters. Each
model skips contexts it has seen too rarely, so the effective order depends on the training data. Counts cover all
examples and stay distributed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import let
from dockcast.operators.skew import adaptive_skew_join
from dockcast.session import materialize, materialize_measured

CLASSES = ("accepted", "rejected")

# Uniform prior probability of a character.
_UNSEEN_PROBABILITY = 1 / 256
# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class MarkovRatio:
    """Scores texts by the two models' likelihood ratio. ``grams`` holds n-gram counts, ``contexts`` context counts.

    When scoring, character windows with a relative frequency above ``1 / broadcast_windows`` use a broadcast join, so
    fewer than ``broadcast_windows`` are broadcast. Only the rest, which cannot be hot keys, are shuffled. The setting
    does not affect scores.
    """

    order: int
    min_context: int
    grams: DataFrame
    contexts: DataFrame
    broadcast_windows: int = 100_000

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, min_context: int = 3
    ) -> "MarkovRatio":
        """Fit both models on ``text, rejected`` rows. Contexts seen fewer than ``min_context`` times are not used."""
        window_counts = (
            examples.select("rejected", F.explode(_char_windows(order)).alias("window"))
            .groupBy("window")
            .agg(
                F.expr("count_if(NOT rejected) AS accepted"),
                F.expr("count_if(rejected) AS rejected"),
            )
        )
        grams = materialize(
            _explode_suffixes(window_counts, order)
            .groupBy("gram")
            .agg(*(F.sum(c).alias(c) for c in CLASSES))
        )
        contexts = grams.groupBy(_ngram_context("gram")).agg(
            *(F.expr(f"sum({label}) AS {label}_total") for label in CLASSES),
            *(F.expr(f"count_if({label} > 0) AS {label}_kinds") for label in CLASSES),
        )
        return cls(order, min_context, grams, materialize(contexts))

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``key, log_ratio`` for each ``key, text`` row. Keys must be unique.

        ``log_ratio`` is the per-character log-likelihood of the text, including its end marker, under the rejected
        model minus that under the accepted model. ``texts`` is read three times.
        """
        windows = texts.select(
            "key", F.explode(_char_windows(self.order)).alias("window")
        )
        ratios, metrics = materialize_measured(
            self._ratios(windows.groupBy("window").count()), total="nvl(sum(count), 0)"
        )
        hot_ratios = ratios.filter(
            F.col("count") > metrics["total"] // self.broadcast_windows
        )
        rare_scored = adaptive_skew_join(
            windows.join(F.broadcast(hot_ratios), "window", "left_anti"),
            ratios,
            ["window"],
        )
        scored = windows.join(F.broadcast(hot_ratios), "window").unionByName(
            rare_scored
        )
        return scored.groupBy("key").agg(
            F.expr(f"sum(ratio) / count(*) / {_FIXED_POINT_SCALE} AS log_ratio")
        )

    def _ratios(self, windows: DataFrame) -> DataFrame:
        """Compute the fixed-point log-likelihood ratio of the last character of each distinct window."""
        count_cols = [
            f"{label}{suffix}"
            for label in CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        suffixes = _explode_suffixes(windows, self.order).select(
            "*", _ngram_context("gram")
        )
        levels = (
            suffixes.join(self.contexts, "context", "left")
            .join(self.grams, "gram", "left")
            .groupBy("window", "count")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(F.length("gram"), *count_cols))
                ).alias("levels")
            )
        )

        def probability_sql(label: str) -> str:
            count = f"nvl(level.{label}, 0)"
            total = f"level.{label}_total"
            n_types = f"level.{label}_kinds"
            smoothed = f"if({total} >= {max(1, self.min_context)}, ({count} + {n_types} * p) / ({total} + {n_types}), p)"
            return (
                f"aggregate(levels, {_UNSEEN_PROBABILITY}D, (p, level) -> {smoothed})"
            )

        ratio = f"bigint(round({_FIXED_POINT_SCALE} * ln({probability_sql('rejected')} / {probability_sql('accepted')})))"
        return levels.selectExpr("window", "count", f"{ratio} AS ratio")


def _char_windows(order: int) -> Column:
    """Return sliding windows of ``order + 1`` characters over ``text``, padded with start and end control codes."""
    characters = f"split(concat(repeat(char(2), {order}), text, char(3)), '')"
    windows = f"transform(sequence(1, size(chars) - {order}), i -> array_join(slice(chars, i, {order + 1}), ''))"
    return F.expr(let("chars", characters, windows))


def _explode_suffixes(windows: DataFrame, order: int) -> DataFrame:
    return windows.withColumn(
        "gram",
        F.explode(
            F.array(*(F.right("window", F.lit(n + 1)) for n in range(order + 1)))
        ),
    )


def _ngram_context(gram_col: str) -> Column:
    return F.expr(f"left({gram_col}, length({gram_col}) - 1) AS context")
