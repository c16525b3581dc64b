"""Batch question answering using retrieval-augmented generation (RAG) and a caller-supplied language model."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.search.exact import DEFAULT_RESULTS, create_question_df
from dockcast.search.index import SearchIndex
from dockcast.search.prompts import (
    SYSTEM_PROMPT,
    attach_hits,
    with_context,
    with_messages,
)
from dockcast.session import Scratch, materialize, shuffle_partitions
from dockcast.sources.tables import TableSpec

log = logging.getLogger(__name__)

ANSWERS = TableSpec(
    "answers",
    {
        "query_id": "bigint",
        "question": "string",
        "n_hits": "int",
        "model": "string",
        "answer": "string",
        "error": "string",
        "messages": "array<struct<role: string, content: string>>",
        "hit_ids": "array<string>",
    },
    ("query_id",),
    hidden={"prompt_hash": "string"},
)

_PROMPTS_PER_TASK = 16


class Completion(Protocol):
    """A chat completion call that takes messages with ``role`` and ``content`` and returns the first response."""

    def __call__(
        self, messages: list[dict[str, str]], *, temperature: float, max_tokens: int
    ) -> str: ...


@dataclass(frozen=True)
class ChatModel:
    """A language model and its request settings. ``load`` runs once per task, so it can open a client."""

    name: str
    load: Callable[[], Completion]
    temperature: float = 0.2
    max_tokens: int = 512
    calls_in_flight: int = 4
    attempts: int = 3
    first_retry_seconds: float = 1.0

    def reply(
        self, complete: Completion, messages: list[dict[str, str]]
    ) -> dict[str, str | None]:
        """Call the model, retrying with exponential backoff, and return the ``answer`` or the last ``error``."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_retry_seconds * 2 ** (attempt - 1))
            try:
                return {
                    "answer": complete(
                        messages,
                        temperature=self.temperature,
                        max_tokens=self.max_tokens,
                    )
                }
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return {"error": last_error}


def build_prompts(
    questions: DataFrame, hits: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Build the chat ``messages`` for each question from its hits, including questions with no hits."""
    questions_with_context = with_context(
        attach_hits(questions.select("query_id", "question"), hits)
    )
    prompts = with_messages(questions_with_context, system_prompt)
    return prompts.selectExpr(
        "query_id", "question", "n_hits", "messages", "hits.id AS hit_ids"
    )


def with_model_responses(prompts: DataFrame, model: ChatModel) -> DataFrame:
    """Call the model on each row's ``messages`` and add its ``answer``, or an ``error`` if all attempts fail."""

    def generate_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call_model = partial(model.reply, model.load())
        response_type = pa.struct({"answer": pa.string(), "error": pa.string()})
        with ThreadPoolExecutor(model.calls_in_flight) as pool:
            for batch in batches:
                yield pa.array(pool.map(call_model, batch.to_pylist()), response_type)

    response_udf = F.arrow_udf(
        generate_responses, "answer string, error string"
    ).asNondeterministic()
    return prompts.withColumn("reply", response_udf("messages")).select(
        *prompts.columns, "reply.*"
    )


def answer_questions(
    index: SearchIndex,
    questions: DataFrame,
    model: ChatModel,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Return each question with its ``n_hits``, ``messages`` and ``answer``. The job fails if retries are exhausted.

    Model calls run eagerly across tasks. The result is materialized, so reading it does not call the model again.
    """
    prompts = build_prompts(questions, index.search_all(questions), system_prompt)
    with Scratch(questions.sparkSession) as scratch:
        return materialize(
            _with_answers(_repartition_prompts(prompts, "query_id", scratch), model)
        )


def ask(
    index: SearchIndex,
    question: str,
    model: ChatModel,
    num_results: int = DEFAULT_RESULTS,
    filters: Mapping[str, object] | None = None,
    system_prompt: str = SYSTEM_PROMPT,
) -> str:
    """Retrieve documents for a single question and return the model's answer."""
    question_df = create_question_df(index.table.store.spark, question)
    hits = index.search(question, num_results, filters).withColumn("query_id", F.lit(0))
    return (
        _with_answers(build_prompts(question_df, hits, system_prompt), model)
        .first()
        .answer
    )


def store_answers(
    index: SearchIndex,
    questions: DataFrame,
    model: ChatModel,
    system_prompt: str = SYSTEM_PROMPT,
) -> DataFrame:
    """Answer the questions, overwrite the ``answers`` table in the index's store, and return its contents.

    Prompts are deduplicated and stored answers act as a cache, so the model is called once per uncached prompt.
    A failed call is stored as an ``error`` and retried on the next run, so successful answers are not lost.
    """
    table = index.table.store.table(ANSWERS).create()
    model_settings = F.lit(f"{model.name}|{model.temperature}|{model.max_tokens}|")
    prompt_hash = F.sha2(F.concat(model_settings, F.to_json("messages")), 256)
    prompts = build_prompts(questions, index.search_all(questions), system_prompt)
    successful_answers = table.entries().filter("error IS NULL")
    cached = successful_answers.select("prompt_hash", "answer", "error").dropDuplicates(
        ["prompt_hash"]
    )
    with Scratch(questions.sparkSession) as scratch:
        prompts = scratch.materialize(prompts.withColumn("prompt_hash", prompt_hash))
        unique_prompts = prompts.select("prompt_hash", "messages").dropDuplicates(
            ["prompt_hash"]
        )
        uncached = _repartition_prompts(
            unique_prompts.join(cached, "prompt_hash", "left_anti"),
            "prompt_hash",
            scratch,
        )
        responses, call_metrics = scratch.materialize_measured(
            with_model_responses(uncached, model).drop("messages")
        )
        answers = prompts.join(cached.unionByName(responses), "prompt_hash").withColumn(
            "model", F.lit(model.name)
        )
        write_metrics = table.replace(answers, failed="error IS NOT NULL")
    log.info(
        "Stored %d answers from %d model calls; %d failed",
        write_metrics["rows"],
        call_metrics["rows"],
        write_metrics["failed"],
    )
    return table.read()


def _repartition_prompts(
    prompts: DataFrame, partition_key: str, scratch: Scratch
) -> DataFrame:
    """Size partitions by prompt count rather than bytes, since prompts are small but model calls are slow."""
    prompts, metrics = scratch.materialize_measured(prompts)
    n_partitions = min(
        metrics["rows"] // _PROMPTS_PER_TASK + 1,
        shuffle_partitions(prompts.sparkSession),
    )
    return prompts.repartition(n_partitions, partition_key)


def _with_answers(prompts: DataFrame, model: ChatModel) -> DataFrame:
    answer_or_raise = F.expr("if(error IS NULL, answer, raise_error(error))")
    return (
        with_model_responses(prompts, model)
        .withColumn("answer", answer_or_raise)
        .drop("error")
    )
