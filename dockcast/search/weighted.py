"""Text search with word weights learned from the corpus (TF-IDF; Salton and Buckley, 1988).

Rendered documents share most of their wording, so raw word counts are dominated by the template. Weighting
by inverse document frequency lets names and rare words drive the ranking instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import value_counts
from dockcast.functions.text import tokens
from dockcast.schemas import FILTER_COLUMNS
from dockcast.search import exact
from dockcast.search.scoring import Scoring
from dockcast.session import materialize_measured

# Caps the broadcast vocabulary: a word of up to 64 bytes qualifies if it has over 1 / COMMON_WORDS of all postings.
COMMON_WORDS = 100_000


def weighted_search(
    questions: DataFrame, documents: DataFrame, limits: exact.Limits = exact.Limits()
) -> DataFrame:
    """Return each question's top documents by TF-IDF similarity, among those sharing at least one word with it."""
    document_counts, corpus_metrics = materialize_measured(
        _with_word_counts(documents, "text").select(
            "id", *FILTER_COLUMNS, "word_counts"
        ),
        with_words="count_if(size(word_counts) > 0)",
    )
    question_counts = _with_word_counts(questions.drop("embedding"), "question").drop(
        "question"
    )
    vocabulary, vocabulary_metrics = materialize_measured(
        _build_vocabulary(
            document_counts, corpus_metrics["with_words"], question_counts
        ),
        n="nvl(sum(n_holding), 0)",
    )
    common_words = vocabulary.filter(
        f"octet_length(word) <= 64 AND n_holding > {vocabulary_metrics['n'] // COMMON_WORDS}"
    )
    requests = exact.build_requests(
        _with_weighted_embedding(question_counts, "query_id", vocabulary, common_words)
    )
    return exact.nearest(
        requests,
        _with_weighted_embedding(document_counts, "id", vocabulary, common_words),
        Scoring(positive_only=True),
        limits,
    )


def _with_word_counts(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn("word_counts", F.expr(value_counts(tokens(text), "word")))


def _build_vocabulary(
    documents: DataFrame, n_documents: int, questions: DataFrame
) -> DataFrame:
    """Return each corpus word with its IDF (``rarity``) and whether it appears in any question (``asked``)."""
    words_sql = "explode(word_counts.word) AS word"
    return (
        documents.selectExpr(words_sql, "false AS asked")
        .unionByName(questions.selectExpr(words_sql, "true AS asked"))
        .groupBy("word")
        .agg(
            F.expr("count_if(NOT asked) AS n_holding"),
            F.expr("bool_or(asked) AS asked"),
        )
        .filter("n_holding > 0")
        .selectExpr(
            "word",
            "asked",
            "n_holding",
            f"1 + ln({n_documents + 1}D / (n_holding + 1)) AS rarity",
        )
    )


def _with_weighted_embedding(
    df: DataFrame, key: str, vocabulary: DataFrame, common_words: DataFrame
) -> DataFrame:
    """Replace ``word_counts`` with a sparse ``embedding``, normalized over all words but keeping only query terms.

    Common words use a broadcast join. Only the remaining words are shuffled, carrying just their count and row key.
    """
    words = df.selectExpr(key, "inline_outer(word_counts)").filter("word IS NOT NULL")
    rare_words = words.join(F.broadcast(common_words), "word", "left_anti").join(
        vocabulary, "word"
    )
    vectors = (
        words.join(F.broadcast(common_words), "word")
        .unionByName(rare_words)
        .groupBy(key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(word, n * rarity)) FILTER (WHERE asked)) AS weights"
            ),
            F.expr("sqrt(sum(n * rarity * n * rarity)) AS length"),
        )
        .filter("size(weights) > 0")
        .selectExpr(
            key,
            "transform_values(weights, (word, weight) -> weight / length) AS embedding",
        )
    )
    return df.drop("word_counts").join(vectors, key)
