"""URL filtering: explicit rules first, then the calibrated likelihood ratio of two character-level Markov models.

Counting and scoring are DataFrame operations. Only a histogram of holdout scores is collected, for calibration.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.frames import temp_column_name, with_struct_fields
from dockcast.llm.markov import MarkovRatio
from dockcast.session import materialize

ALLOW, BLOCK = "allow", "block"

# One fold is held out from training and used to calibrate the scores.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    def __str__(self) -> str:
        return self.host + self.path


def apply_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict``, overwriting columns with those names.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes precedence,
    with ties going to block rules. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(_sanitize_url(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = with_struct_fields(
        pages_df, F.struct(host.alias("host"), path.alias("path"))
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    return with_struct_fields(parsed_df, best_match)


@dataclass(frozen=True)
class UrlFilter:
    """URL classifier with block probability ``sigmoid(slope * log_ratio + intercept)``.

    The models score the full URL, lowercased and without its scheme. Null URLs are treated as empty.
    """

    models: MarkovRatio
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        order: int = 4,
        url_col: str = "url",
        verdict_col: str = "verdict",
    ) -> "UrlFilter":
        """Fit the filter on URLs labeled ``allow`` or ``block``, ignoring other rows.

        URLs are deduplicated, and those with both labels are treated as blocked. If the calibration holdout does not
        contain both classes, every predicted probability is 0.5.
        """
        labeled_df = examples_df.select(
            _normalize_url(url_col).alias("text"), F.col(verdict_col).alias("verdict")
        )
        deduplicated_df = materialize(
            labeled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
            .groupBy("text")
            .agg(F.bool_or(F.col("verdict") == BLOCK).alias("rejected"))
            .withColumn("key", _hash_key(F.col("text")))
        )
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        models = MarkovRatio.fit(deduplicated_df.filter(~is_holdout), order)
        # Mean log ratios are at most a few tens in magnitude, so there are at most a few thousand bins to collect.
        histogram_df = (
            models.score(deduplicated_df.filter(is_holdout))
            .join(deduplicated_df, "key")
            .groupBy(F.round("log_ratio", 2))
            .agg(F.expr("count_if(NOT rejected)"), F.expr("count_if(rejected)"))
        )
        return cls(models, *fit_platt_scaling(sorted(histogram_df.collect())))

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[UrlRule] = (),
        max_probability: float = 0.5,
        url_col: str = "url",
    ) -> DataFrame:
        """Add or overwrite the :func:`apply_rules` columns, ``log_ratio`` and ``block_probability``.

        If no rule matches, the verdict is ``block`` when the probability exceeds ``max_probability``, else ``allow``.
        All rows are preserved, including duplicates, and each distinct URL is scored once.
        """
        key_col = temp_column_name()
        ratio_col = temp_column_name()
        urls_df = pages_df.select(_normalize_url(url_col).alias("text")).distinct()
        scores_df = materialize(
            self.models.score(
                materialize(urls_df.withColumn("key", _hash_key(F.col("text"))))
            )
        )
        keyed_df = pages_df.withColumn(key_col, _hash_key(_normalize_url(url_col)))
        scored_pages_df = apply_rules(
            keyed_df.join(scores_df.toDF(key_col, ratio_col), key_col), rules, url_col
        )
        probability = 1 / (1 + F.exp(-(self.slope * F.col(ratio_col) + self.intercept)))
        verdict = F.coalesce(
            "verdict", F.when(probability > max_probability, BLOCK).otherwise(ALLOW)
        )
        output_cols = {
            "verdict": verdict,
            "log_ratio": F.col(ratio_col),
            "block_probability": probability,
        }
        return scored_pages_df.withColumns(output_cols).drop(key_col, ratio_col)


def fit_platt_scaling(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit the Platt (1999) slope and intercept to ``score, n_accepted, n_rejected`` bins using Newton's method."""
    n_accepted, n_rejected = (sum(row[column] for row in bins) for column in (1, 2))
    if not n_accepted or not n_rejected:
        return 0.0, 0.0
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    negative_target = 1 / (n_accepted + 2)
    positive_target = (n_rejected + 1) / (n_rejected + 2)
    slope = intercept = 0.0
    for _ in range(100):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = 1e-6
        for score, accepted, rejected in bins:
            probability = 0.5 + 0.5 * math.tanh((slope * score + intercept) / 2)
            error = accepted * (probability - negative_target) + rejected * (
                probability - positive_target
            )
            weight = (accepted + rejected) * probability * (1 - probability)
            grad_slope += error * score
            grad_intercept += error
            hess_slope += weight * score * score
            hess_cross += weight * score
            hess_intercept += weight
        determinant = hess_slope * hess_intercept - hess_cross * hess_cross
        if determinant <= 0 or abs(grad_slope) + abs(grad_intercept) < 1e-9 * (
            n_accepted + n_rejected
        ):
            break
        slope -= (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept -= (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return slope, intercept


def _sanitize_url(url_col: str) -> Column:
    return F.coalesce(F.make_valid_utf8(url_col), F.lit(""))


def _normalize_url(url_col: str) -> Column:
    return F.regexp_replace(
        F.lower(_sanitize_url(url_col)), "^[a-z][a-z0-9+.-]*://", ""
    )


def _hash_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 224))
