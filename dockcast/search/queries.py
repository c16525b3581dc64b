"""Predefined indexing, search and prompt queries over the input tables in ``data_dir``.

Queries that need a persisted index build it in a fresh workspace first.
"""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.embeddings import is_valid_vector
from dockcast.operators.changes import (
    FIELDS,
    compare,
    get_latest_changes,
    apply_change_feed,
)
from dockcast.operators.documents import SUMMARY_TYPE
from dockcast.schemas import DOCUMENT_SCHEMA
from dockcast.search import (
    answers,
    approximate,
    compact,
    exact,
    latent,
    mentions,
    prompts,
    stand_ins,
    weighted,
)
from dockcast.search.cell_index import CellIndex
from dockcast.search.embedders import Embedder, WordEmbedder
from dockcast.search.index import SearchIndex
from dockcast.sources.catalog import create_scratch_schema
from dockcast.sources.inputs import read_input, read_inputs
from dockcast.sources.search_log import (
    decode_hits,
    decode_requests,
    deduplicate_requests,
    with_response,
)
from dockcast.sources.workspace import Store, Workspace

SLOTS = "map_keys(embedding) AS slots"


def get_or_build_snapshot_index(
    store: Store, data_dir: str, embedder: Embedder = WordEmbedder()
) -> SearchIndex:
    """Return the store's index, building it from the document snapshot if it does not exist."""
    return SearchIndex(store, embedder).create_if_absent(
        read_input(store.spark, data_dir, "kb_documents")
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero slots and weights of each document's word vector, or one null row if it has none."""
    documents = read_input(spark, data_dir, "kb_documents").withColumn(
        "embedding", WordEmbedder().embed("text")
    )
    return documents.selectExpr("id", "explode_outer(embedding) AS (slot, weight)")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index of the document snapshot and read it back."""
    return (
        get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
        .read()
        .selectExpr(*DOCUMENT_SCHEMA, SLOTS)
    )


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the snapshot index and flag the entries that needed a new embedding."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    initial_version = index.table.version
    index.apply_changes(read_input(spark, data_dir, "kb_changes"))
    return index.read().selectExpr(
        *DOCUMENT_SCHEMA, SLOTS, f"embedded_in > {initial_version} AS embedded"
    )


def follow_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a plain Spark table of the snapshot, overwrite the table, and report the actions of the next sync."""
    snapshot, change_feed = read_inputs(spark, data_dir, "kb_documents", "kb_changes")
    index = SearchIndex(Workspace.fresh(spark).store())
    source_table = f"{create_scratch_schema(spark)}.documents"
    index_states = []
    for documents in (snapshot, apply_change_feed(snapshot, change_feed)):
        documents.write.saveAsTable(source_table, mode="overwrite")
        index.follow(source_table)
        index_states.append(index.read().selectExpr(*DOCUMENT_SCHEMA, SLOTS))
    action = """CASE change_type WHEN 'insert' THEN 'inserted' WHEN 'delete' THEN 'deleted'
                                 WHEN 'update' THEN if(text <=> before.text, 'fields_changed', 'text_changed')
                                 ELSE 'unchanged' END AS action"""
    final_columns = (
        f"if(change_type = 'delete', NULL, {name}) AS {name}"
        for name in (*FIELDS, "slots")
    )
    return compare(*index_states, ["id"], [*FIELDS, "slots"]).selectExpr(
        "id", action, *final_columns
    )


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents for a sample question about capacity risk."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    return index.search("Which warehouses are at risk of exceeding capacity?")


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three network summaries for a sample question about the forecast trend."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    return index.search(
        "forecast trend across all warehouses", 3, {"doc_type": SUMMARY_TYPE}
    )


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a lexical search for each saved question, applying its filters."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    return index.search_all(read_input(spark, data_dir, "questions"))


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each saved question's hits as a JSON response in the external search service's format."""
    questions = read_input(spark, data_dir, "questions").select("query_id")
    return with_response(
        prompts.attach_hits(questions, batch_search(spark, data_dir))
    ).drop("hits")


def embed_with_model(
    spark: SparkSession, data_dir: str, embedder: Embedder = stand_ins.TRIGRAM_EMBEDDER
) -> DataFrame:
    """Index the documents and search for each saved question using the given embedding model."""
    index = get_or_build_snapshot_index(
        Workspace.fresh(spark).store(), data_dir, embedder
    )
    return index.search_all(read_input(spark, data_dir, "questions"))


def weighted_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a TF-IDF search for each saved question."""
    return weighted.weighted_search(
        *read_inputs(spark, data_dir, "questions", "kb_documents")
    ).select("query_id", "rank", "id", "score")


def learned_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder on the documents, use it to index them, and search for each saved question."""
    store = Workspace.fresh(spark).store()
    embedder = latent.train_embedder(store, read_input(spark, data_dir, "kb_documents"))
    return get_or_build_snapshot_index(store, data_dir, embedder).search_all(
        read_input(spark, data_dir, "questions")
    )


def documents_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that have a valid vector from the external model."""
    return exact.attach_external_vectors(
        *read_inputs(spark, data_dir, "kb_documents", "kb_vectors")
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest documents for each saved question using the external model's vectors."""
    return exact.search_external_vectors(
        *read_inputs(spark, data_dir, "questions", "kb_documents", "kb_vectors")
    )


def compact_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the external vectors quantized to 72 bytes each and search them for each saved question."""
    index = compact.store_compact_index(
        Workspace.fresh(spark).store(), documents_with_vectors(spark, data_dir)
    )
    requests = exact.build_external_requests(read_input(spark, data_dir, "questions"))
    return exact.nearest(requests, index).select("query_id", "rank", "id", "score")


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate nearest-neighbour search for each logged request."""
    requests = deduplicate_requests(
        read_input(spark, data_dir, "search_log")
    ).withColumnRenamed("request_id", "query_id")
    hits = approximate.approximate_nearest(
        exact.build_external_requests(requests), documents_with_vectors(spark, data_dir)
    )
    return hits.selectExpr("query_id AS request_id", "rank", "id", "score")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five similar documents for each document."""
    return approximate.find_related_documents(documents_with_vectors(spark, data_dir))


def index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the valid external vectors into cells and store them by cell, along with the centroids."""
    vectors = read_input(spark, data_dir, "kb_vectors").filter(is_valid_vector())
    return (
        CellIndex(Workspace.fresh(spark).store())
        .build(vectors)
        .vectors.read()
        .drop("embedding")
    )


def stored_cell_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cell index, then probe a subset of its cells for each saved question without retraining."""
    store = Workspace.fresh(spark).store()
    questions, documents, vectors = read_inputs(
        spark, data_dir, "questions", "kb_documents", "kb_vectors"
    )
    CellIndex(store).build(vectors.filter(is_valid_vector()))
    hits = CellIndex(store).search(exact.build_external_requests(questions), documents)
    return hits.select("query_id", "rank", "id", "cell", "score")


def sync_cells(spark: SparkSession, data_dir: str, cutoff_week: int = 42) -> DataFrame:
    """Index documents through ``cutoff_week``, sync with all non-deleted documents, and return old and new cells."""
    documents = documents_with_vectors(spark, data_dir)
    deleted = get_latest_changes(read_input(spark, data_dir, "kb_changes")).filter(
        "change_type = 'delete'"
    )
    index = CellIndex(Workspace.fresh(spark).store()).build(
        documents.filter(f"week <= {cutoff_week:d}")
    )
    old_assignments = index.vectors.read().selectExpr(
        "id", "cell AS old_cell", "similarity AS old_similarity"
    )
    index.sync(documents.join(deleted, "id", "left_anti"))
    return old_assignments.join(index.vectors.read(), "id", "full").selectExpr(
        "id",
        "old_cell",
        "cell AS new_cell",
        "coalesce(similarity, old_similarity) AS similarity",
    )


def warehouse_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the warehouses mentioned in each document, so that summaries can also be found by warehouse."""
    return mentions.warehouse_mentions(
        *read_inputs(spark, data_dir, "kb_documents", "warehouses")
    )


def week_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each week's texts into a single context block."""
    contexts = prompts.week_contexts(read_input(spark, data_dir, "kb_documents"))
    return contexts.selectExpr(
        "week", "n_documents", "bigint(length(context)) AS n_chars", "context"
    )


def week_context_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each week's context into consecutive parts of at most 16,000 characters."""
    return prompts.week_context_parts(read_input(spark, data_dir, "kb_documents"))


def week_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt with the full week's context for each saved question that has a week filter."""
    return prompts.week_prompts(
        *read_inputs(spark, data_dir, "questions", "kb_documents")
    )


def hit_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text previews for each logged hit."""
    hits = prompts.with_previews(decode_hits(read_input(spark, data_dir, "search_log")))
    return hits.select(
        "request_id", "rank", "id", "one_line", "preview_100", "preview_200"
    )


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each logged request's hits as a numbered context block."""
    requests = decode_requests(read_input(spark, data_dir, "search_log"))
    return prompts.with_context(requests).select("request_id", "n_hits", "context")


def rag_messages(
    spark: SparkSession, data_dir: str, system_prompt: str = prompts.SYSTEM_PROMPT
) -> DataFrame:
    """Build the system and user messages for each logged question."""
    requests = prompts.with_context(
        decode_requests(read_input(spark, data_dir, "search_log"))
    )
    return (
        prompts.with_messages(requests, system_prompt)
        .selectExpr("request_id", "posexplode_outer(messages) AS (place, message)")
        .selectExpr("request_id", "place + 1 AS turn", "message.*")
    )


def rag_answers(
    spark: SparkSession,
    data_dir: str,
    model: answers.ChatModel = stand_ins.FIRST_LINE_MODEL,
) -> DataFrame:
    """Return the prompt and the model's answer for each saved question."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    answered = answers.answer_questions(
        index, read_input(spark, data_dir, "questions"), model
    )
    return answered.selectExpr(
        "query_id", "n_hits", "messages[1].content AS user_message", "answer"
    )


def rag_model_answers(
    spark: SparkSession,
    data_dir: str,
    model: answers.ChatModel = stand_ins.PASSAGE_MODEL,
) -> DataFrame:
    """Answer the saved questions with the given language model and store the answers."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    return answers.store_answers(
        index, read_input(spark, data_dir, "questions"), model
    ).drop("messages", "hit_ids")


def refresh_answers(
    spark: SparkSession,
    data_dir: str,
    model: answers.ChatModel = stand_ins.FIRST_LINE_MODEL,
    system_prompt: str = prompts.SYSTEM_PROMPT,
) -> DataFrame:
    """Store answers for the snapshot, sync the index, and regenerate only those whose retrieved context changed."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    questions, change_feed = read_inputs(spark, data_dir, "questions", "kb_changes")
    old_answers = answers.store_answers(index, questions, model, system_prompt)
    index.apply_changes(change_feed)
    return (
        answers.store_answers(index, questions, model, system_prompt)
        .join(
            old_answers.selectExpr(
                "query_id", "messages AS old_messages", "hit_ids AS old_hit_ids"
            ),
            "query_id",
        )
        .selectExpr(
            "query_id",
            "n_hits",
            "size(array_except(hit_ids, old_hit_ids)) AS n_new_hits",
            "messages != old_messages AS asked_again",
            "messages[1].content AS user_message",
            "answer",
        )
    )
