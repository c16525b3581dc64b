"""Rule-based quality filtering: two fixed rules, followed by a decision list learned from labelled text statistics.

Statistics and rules are row-level SQL expressions, so evaluating a corpus takes one scan with no shuffle or Python UDF.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import let
from dockcast.llm.decision_list import SequentialCovering, Rule, first_match
from dockcast.llm.frames import (
    quote_identifier,
    sample_labelled,
    temp_column_name,
    with_struct_fields,
)
from dockcast.llm.words import WORD_PATTERN

REPEAT_WINDOW = 5

# Features available to rules in addition to ``n_words``, as (numerator, denominator) pairs of text statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def text_statistics(text_col: str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 if the text is null or has no words.

    * ``n_words``, ``word_chars``: words and the code points they contain
    * ``n_symbols``: characters in ``#*$%&|<>``
    * ``n_punctuation``, ``n_upper_case``, ``n_digits``: characters in the corresponding Unicode category
    * ``n_lines``, ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line
    * ``n_repeat_words``: words covered by any repeated word 5-gram, including its first occurrence
    """

    def count_chars(char_class: str) -> str:
        return f"length(regexp_replace(marks, r'[^{char_class}]+', ''))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) > {REPEAT_WINDOW}, {_count_words_in_repeated_windows('words')}, 0)",
        "n_lines": "size(lines)",
        "n_punctuation": count_chars(r"\p{P}"),
        "n_upper_case": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
    }
    expr = f"struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in count_exprs.items())})"
    expr = let("words", f"regexp_extract_all(body, r'{WORD_PATTERN}', 0)", expr)
    expr = let(
        "lines",
        rf"filter(split(body, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        expr,
    )
    # Most text is lower-case letters and spaces. Strip them first so the four character counts scan less input.
    expr = let("marks", "regexp_replace(body, '[a-z ]+', '')", expr)
    return F.expr(let("body", f"coalesce({quote_identifier(text_col)}, '')", expr))


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that combines fixed thresholds with learned rules.

    A text is rejected if it has fewer than ``min_words`` words, more than ``max_repeat_percent`` percent repeated
    words, or matches a learned rule. Texts that are null or have no words fail the first check. Texts are never
    truncated, and a value exactly at a fixed threshold passes. Results depend only on the text, so duplicate rows and
    rows with a null id are also evaluated.
    """

    rules: tuple[Rule, ...] = ()
    min_words: int = 10
    max_repeat_percent: int = 20

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 10_000,
        covering: SequentialCovering = SequentialCovering(),
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "label",
    ) -> "QualityRules":
        """Return a copy with rules trained to reject label 0 among documents that pass the fixed thresholds.

        The rules are learned from the statistics of at most ``max_documents`` documents labelled 0 or 1. Other
        labels, including null, are ignored. No rules are learned unless both classes are present.
        """
        sample = sample_labelled(
            documents, labels, max_documents, seed, id_col, text_col, label_col
        )
        with_stats = sample.select(
            "doc_id",
            "label",
            F.explode(F.array(text_statistics("text"))).alias("counts"),
        )
        features = _build_features(F.col("counts"))
        training_data = (
            with_stats.filter(~self._base_failed(F.col("counts")))
            .withColumns(features)
            .drop("counts")
        )
        rows = sorted(training_data.collect())
        feature_values = {
            name: np.array([row[name] for row in rows], np.float64) for name in features
        }
        rules = covering.learn(
            feature_values, np.array([row.label == 0 for row in rows], bool), seed
        )
        return QualityRules(rules, self.min_words, self.max_repeat_percent)

    def judge(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the :func:`text_statistics` columns, ``base_failed``, ``rule`` and ``kept``.

        ``rule`` is the text of the first learned rule that rejects the row, or null.
        """
        temp_col = temp_column_name()
        with_stats = with_struct_fields(
            documents, F.struct(text_statistics(text_col).alias(temp_col))
        )
        stats = F.col(temp_col)
        stat_columns = {
            field: stats[field] for field in with_stats.schema[temp_col].dataType.names
        }
        result_columns = {
            "base_failed": self._base_failed(stats),
            "rule": self._rule(stats),
            "kept": self._kept(stats),
        }
        return with_stats.withColumns(stat_columns | result_columns).drop(temp_col)

    def keep(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass all fixed and learned rules, with their columns unchanged."""
        temp_col = temp_column_name()
        with_stats = with_struct_fields(
            documents, F.struct(text_statistics(text_col).alias(temp_col))
        )
        return with_stats.filter(self._kept(F.col(temp_col))).drop(temp_col)

    def _base_failed(self, stats: Column) -> Column:
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        return (stats["n_words"] < self.min_words) | is_repetitive

    def _rule(self, stats: Column) -> Column:
        return first_match(self.rules, _build_features(stats))

    def _kept(self, stats: Column) -> Column:
        return ~self._base_failed(stats) & self._rule(stats).isNull()


def _build_features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[num] / F.greatest(stats[denom], F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return {"n_words": stats["n_words"], **ratios}


def _count_words_in_repeated_windows(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Each one contributes only its words before the start of the next
    repeated n-gram, so overlaps are not double-counted.
    """
    ngram_words = ", ".join(
        f"{words}[start + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    ngrams = f"transform(sequence(0, size({words}) - {REPEAT_WINDOW}), start -> concat_ws(' ', {ngram_words}))"
    sorted_ngrams = "sort_array(transform(windows, (phrase, start) -> named_struct('phrase', phrase, 'start', start)))"
    is_duplicate = "(entry, i) -> entry.phrase IN (get(in_order, i - 1).phrase, get(in_order, i + 1).phrase)"
    starts = let(
        "in_order", sorted_ngrams, f"sort_array(filter(in_order, {is_duplicate}).start)"
    )
    span_lengths = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start))"
    n_covered = let(
        "starts",
        starts,
        f"aggregate({span_lengths}, 0, (total, reach) -> total + reach)",
    )
    return let(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
    )
