"""Tests for language model calls, using synthetic questions and responses."""

import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from dockcast.portable_sql import load_statement
from dockcast.search.answers import ChatModel, answer_questions, ask, store_answers
from dockcast.search.index import SearchIndex
from dockcast.search.queries import rag_model_answers
from dockcast.search.stand_ins import PASSAGE_MODEL
from tests.helpers import create_df, collect_sorted_rows, run_sql


@pytest.fixture
def index(spark, store):
    rows = [
        ("a", 3, "A", "warehouse", "Note\n\nThe gate is shut."),
        ("b", 4, None, "memo", "The dock is open."),
    ]
    return SearchIndex(store).create_if_absent(create_df(spark, "kb_documents", rows))


def test_model_receives_messages_and_settings_even_without_hits(index):
    echo_model = ChatModel(
        "echo", lambda: lambda messages, **settings: json.dumps([messages, settings])
    )
    (system, user), settings = json.loads(
        ask(
            index,
            "Why {so}?",
            echo_model,
            filters={"week": 9},
            system_prompt="Be brief.",
        )
    )
    assert settings == {"temperature": 0.2, "max_tokens": 512}
    assert system == {"role": "system", "content": "Be brief."}
    assert (
        user["role"] == "user"
        and "\n\nCONTEXT:\n\n\nQUESTION: Why {so}?\n\n" in user["content"]
    )


def test_answer_uses_top_ranked_document(index):
    answer = ask(index, "Is the gate shut?", PASSAGE_MODEL)
    assert answer == "[1] Type: warehouse | Warehouse: A | Week: 3: The gate is shut."


def test_retries_failed_model_call():
    failures = [TimeoutError("busy")] * 2

    def flaky_complete(messages, **settings):
        if failures:
            raise failures.pop()
        return "fine"

    assert ChatModel("flaky", lambda: flaky_complete, first_retry_seconds=0).reply(
        flaky_complete, []
    ) == {"answer": "fine"}


def test_reuses_stored_answers_and_retries_failures(spark, index):
    calls = spark.sparkContext.accumulator(0)

    def create_model(failing_word):
        def complete(messages, **settings):
            calls.add(1)
            if f"QUESTION: {failing_word}" in messages[1]["content"]:
                raise TimeoutError("busy")
            return "fine"

        return ChatModel("counting", lambda: complete, calls_in_flight=1, attempts=1)

    def store_and_collect(model):
        return collect_sorted_rows(
            store_answers(index, questions, model).select("query_id", "answer", "error")
        )

    questions = create_df(
        spark, "questions", [(1, "gate"), (2, "gate"), (3, "dock"), (4, None)]
    )
    assert store_and_collect(create_model("dock")) == [
        (1, "fine", None),
        (2, "fine", None),
        (3, None, "TimeoutError: busy"),
    ]
    assert calls.value == 2
    assert store_and_collect(create_model("gate")) == [
        (query_id, "fine", None) for query_id in (1, 2, 3)
    ]
    assert calls.value == 3
    with pytest.raises(PySparkException, match="busy"):
        answer_questions(index, questions, create_model("dock")).collect()


def test_model_calls_span_partitions_and_are_not_repeated_by_second_action(
    spark, index
):
    calls = spark.sparkContext.accumulator(0)

    def load_model():
        partition_id = str(TaskContext.get().partitionId())
        return lambda messages, **settings: calls.add(1) or partition_id

    # Half of the questions contain no words, so they return no hits.
    questions = create_df(
        spark,
        "questions",
        [(query_id, "gate" if query_id % 2 else "?") for query_id in range(100)],
    )
    answers = answer_questions(
        index, questions, ChatModel("counting", load_model, calls_in_flight=1)
    )
    first, second = (
        collect_sorted_rows(answers.select("query_id", "n_hits", "answer"))
        for _ in range(2)
    )
    assert first == second and calls.value == len(first) == 100
    assert {n_hits for _, n_hits, _ in first} == {0, 2} and len(
        {partition_id for *_, partition_id in first}
    ) > 3


def test_recomputes_answers_only_for_changed_prompts(spark, index):
    calls = spark.sparkContext.accumulator(0)
    model = ChatModel(
        "counting",
        lambda: lambda messages, **settings: calls.add(1) or "fine",
        calls_in_flight=1,
    )
    questions = create_df(spark, "questions", [(1, "gate", 1), (2, "dock", 1)])
    store_answers(index, questions, model)
    index.apply_changes(
        create_df(
            spark,
            "kb_changes",
            [("b", 4, None, "memo", "The dock is full.", "update", 1)],
        )
    )
    for _ in range(2):
        store_answers(index, questions, model).collect()
        assert calls.value == 2 + 1
    store_answers(index, questions, model, system_prompt="Be brief.")
    assert calls.value == 3 + 2


def test_rag_answers_each_question_from_its_retrieved_context(spark, data_dir):
    prompts = {
        row["query_id"]: row
        for row in run_sql(data_dir, load_statement("rag_answers")).to_pylist()
    }
    answers = rag_model_answers(spark, data_dir).collect()
    assert sorted(row.query_id for row in answers) == sorted(prompts)
    for row in answers:
        prompt = prompts[row.query_id]
        assert row.error is None and row.n_hits == prompt["n_hits"]
        assert not row.n_hits or row.answer.split()[-1] in prompt["user_message"]
