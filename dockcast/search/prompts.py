"""Build context blocks, prompts and chat messages. Texts and questions are inserted verbatim, without truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.text import render_template, quoted
from dockcast.operators.documents import WAREHOUSE_TYPE
from dockcast.operators.skew import (
    split_by_size,
    concat_ordered,
    salted_left_join,
    semi_join,
)
from dockcast.schemas import HIT_COLUMNS

# Prompt text and templates sent to the language model.
SYSTEM_PROMPT = (
    "You are a helpful AI assistant that helps users interpret planning data."
)
HIT_TEMPLATE = (
    "[{rank}] Type: {doc_type} | Warehouse: {warehouse} | Week: {week}\n{text}"
)
HIT_SEPARATOR = "\n\n---\n\n"
USER_TEMPLATE = """\
Use the following planning documents to answer the question.

CONTEXT:
{context}

QUESTION: {question}

Answer concisely, referencing specific warehouses and weeks where relevant."""
WEEK_TEMPLATE = """\
Answer the question using the context below.

Context:
{context}

Question:
{question}"""
DOCUMENT_SEPARATOR = "\n\n"

_CONTEXT_SORT_COLUMNS = ["is_other_type", "lacks_warehouse", "warehouse", "id"]


def with_previews(hits: DataFrame) -> DataFrame:
    """Add display columns for ``text``: a single-line version and previews of the first 100 and 200 characters."""
    return hits.selectExpr(
        "*",
        r"replace(coalesce(text, ''), '\n', ' ') AS one_line",
        *(
            f"left(coalesce(text, ''), {length}) AS preview_{length}"
            for length in (100, 200)
        ),
    )


def attach_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``hits`` array with each question's top-k hits in rank order, or an empty array if it has none."""
    hits_by_query = hits.groupBy("query_id").agg(
        F.expr(
            f"sort_array(collect_list(struct(rank, score, {', '.join(HIT_COLUMNS)}))) AS hits"
        )
    )
    return questions.join(hits_by_query, "query_id", "left").withColumn(
        "hits", F.expr("coalesce(hits, array())")
    )


def with_context(requests: DataFrame) -> DataFrame:
    """Add ``n_hits`` and ``context``, which renders the ``hits`` array as a numbered text block."""

    def format_hit(hit: Column) -> Column:
        fields = ("rank", "doc_type", "warehouse", "week", "text")
        return render_template(
            HIT_TEMPLATE,
            **{
                name: F.coalesce(hit[name].cast("string"), F.lit("None"))
                for name in fields
            },
        )

    return requests.withColumns(
        {
            "n_hits": F.size("hits"),
            "context": F.array_join(F.transform("hits", format_hit), HIT_SEPARATOR),
        }
    )


def with_messages(
    requests: DataFrame,
    system_prompt: str = SYSTEM_PROMPT,
    template: str = USER_TEMPLATE,
) -> DataFrame:
    """Add system and user chat ``messages`` built from ``question`` and ``context``, dropping null questions."""

    def build_message(role: str, content: Column) -> Column:
        return F.named_struct(F.lit("role"), F.lit(role), F.lit("content"), content)

    messages = F.array(
        build_message("system", F.lit(system_prompt)),
        build_message("user", render_template(template)),
    )
    return requests.filter("question IS NOT NULL").withColumn("messages", messages)


def week_contexts(documents: DataFrame) -> DataFrame:
    """Return ``n_documents`` and the concatenated ``context`` per week, warehouse documents first, sorted by name."""
    error_hint = "Use week_context_parts."
    contexts = concat_ordered(
        _prepare_context_documents(documents),
        ["week"],
        _CONTEXT_SORT_COLUMNS,
        DOCUMENT_SEPARATOR,
        error_hint,
        context="text",
    )
    return contexts.withColumnRenamed("n_rows", "n_documents")


def week_context_parts(documents: DataFrame, characters: int = 16_000) -> DataFrame:
    """Like :func:`week_contexts`, but split at document boundaries into parts that fit a model's context window.

    Each part is at most ``characters`` long, except that an oversized document is kept intact as its own part.
    Parts are numbered from 1, and joining them in that order reproduces the week's full context.
    """
    separator_length = len(DOCUMENT_SEPARATOR)
    chunked = split_by_size(
        _prepare_context_documents(documents),
        ["week"],
        _CONTEXT_SORT_COLUMNS,
        f"length(text) + {separator_length}",
        characters + separator_length,
    )
    sorted_texts_sql = f"sort_array(collect_list(struct({', '.join(_CONTEXT_SORT_COLUMNS)}, text))).text"
    return chunked.groupBy("week", "part").agg(
        F.expr("count(*) AS n_documents"),
        F.expr(
            f"array_join({sorted_texts_sql}, {quoted(DOCUMENT_SEPARATOR)}) AS context"
        ),
    )


def week_prompts(
    questions: DataFrame, documents: DataFrame, template: str = WEEK_TEMPLATE
) -> DataFrame:
    """Build a ``prompt`` for each question with a week filter, using all of that week's documents as context."""
    week_questions = questions.filter(
        "question IS NOT NULL AND filters.week IS NOT NULL"
    ).select("query_id", "question", "filters.week")
    contexts = week_contexts(semi_join(documents, week_questions.select("week")))
    return (
        salted_left_join(week_questions, contexts, ["week"], spread_by="query_id")
        .withColumn(
            "prompt", render_template(template, context="coalesce(context, '')")
        )
        .selectExpr(
            "query_id", "week", "coalesce(n_documents, 0) AS n_documents", "prompt"
        )
    )


def _prepare_context_documents(documents: DataFrame) -> DataFrame:
    return documents.filter("week IS NOT NULL AND text IS NOT NULL").selectExpr(
        "*",
        f"NOT doc_type <=> '{WAREHOUSE_TYPE}' AS is_other_type",
        "warehouse IS NULL AS lacks_warehouse",
    )
