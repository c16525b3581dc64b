"""Run jobs, search the index, or run a predefined query."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dockcast.functions.weeks import current_week
from dockcast.operators.generation import DEFAULT_SEED
from dockcast.plans.incremental import update_knowledge_base, update_network_bands
from dockcast.plans.refresh import PublishConfig, refresh, refresh_from_seed
from dockcast.registry import all_queries
from dockcast.schemas import FILTER_COLUMNS
from dockcast.search.answers import ask, store_answers
from dockcast.search.embedders import WordEmbedder
from dockcast.search.exact import DEFAULT_RESULTS
from dockcast.search.index import SearchIndex
from dockcast.search.prompts import SYSTEM_PROMPT, with_previews
from dockcast.session import create_session
from dockcast.sources.catalog import bootstrap
from dockcast.sources.demo import build_demo_network
from dockcast.sources.inputs import read_input, read_inputs, stream_input
from dockcast.sources.workspace import ENVIRONMENTS, Store, Workspace
from dockcast.streaming.revisions import merge_revision_stream, log_overflow_alerts


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    options.run(create_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="folder of the input tables")

    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument("--root", required=True, help="folder of the stored tables")
    store_args.add_argument(
        "--workspace", default=Workspace.name, help="prefix of the schema names"
    )
    store_args.add_argument("--env", default="dev", choices=ENVIRONMENTS)
    store_args.add_argument(
        "--schema",
        metavar="[CATALOG.]SCHEMA",
        help="the environment's schema, if it has one already",
    )
    store_args.add_argument(
        "--embedder",
        type=pkgutil.resolve_name,
        default=WordEmbedder(),
        metavar="MODULE:NAME",
    )

    search_args = argparse.ArgumentParser(add_help=False)
    search_args.add_argument("question")
    search_args.add_argument("-k", "--num-results", type=int, default=DEFAULT_RESULTS)
    search_args.add_argument("--week", type=int)
    search_args.add_argument("--warehouse")
    search_args.add_argument("--doc-type")

    parser = argparse.ArgumentParser(prog="dockcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("list", help="Name the ready-made queries.")
    query_parser = add_command("query", _run_query, data_args)
    query_parser.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    refresh_parser = add_command("refresh", _run_refresh, data_args, store_args)
    refresh_parser.add_argument(
        "--weeks", type=int, help="keep only so many weeks; all by default"
    )
    generate_parser = add_command("generate", _run_generate, store_args)
    generate_parser.add_argument(
        "--data",
        help="folder of the warehouses and scenario rules; a demo network by default",
    )
    generate_parser.add_argument("--weeks", type=int, default=10)
    generate_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for job_parser in (refresh_parser, generate_parser):
        job_parser.add_argument(
            "--end-week",
            type=int,
            default=current_week(),
            help="today's ISO week by default",
        )
        job_parser.add_argument(
            "--summary-parts", type=int, default=1, help="documents per weekly summary"
        )
    add_command("catch-up", _run_catch_up, data_args, store_args)
    add_command("follow", _run_follow, store_args).add_argument(
        "table", help="a catalog table with the document columns"
    )
    add_command("search", _run_search, search_args, store_args)
    for llm_parser in (
        add_command("ask", _run_ask, search_args, store_args),
        add_command("answer", _run_answer, data_args, store_args),
    ):
        llm_parser.add_argument(
            "--model", type=pkgutil.resolve_name, required=True, metavar="MODULE:NAME"
        )
        llm_parser.add_argument("--system-prompt", default=SYSTEM_PROMPT)
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the tables and the index from the forecast feed."""
    inputs = read_inputs(
        spark, options.data, "forecasts", "capacities", "scenario_rules"
    )
    print(
        refresh(
            _get_workspace(spark, options),
            options.env,
            *inputs,
            **_get_run_settings(options),
        )
    )


def _run_generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the tables and the index from seeded forecasts."""
    inputs = (
        read_inputs(spark, options.data, "warehouses", "scenario_rules")
        if options.data
        else build_demo_network(spark)
    )
    workspace = _get_workspace(spark, options)
    print(
        refresh_from_seed(
            workspace,
            options.env,
            *inputs,
            seed=options.seed,
            **_get_run_settings(options),
        )
    )


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the alerts, tables and index with the revisions received since the last run."""
    store = _get_store(spark, options)
    _, documents = bootstrap(store)
    revisions = stream_input(spark, options.data, "forecasts")
    capacities = read_input(spark, options.data, "capacities")
    log_overflow_alerts(store, revisions, capacities)
    merge_revision_stream(
        store, revisions, capacities, update_network_bands, update_knowledge_base
    )
    print(SearchIndex(store, options.embedder).sync(documents))


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the index with a user-provided document table."""
    print(
        SearchIndex(_get_store(spark, options), options.embedder).follow(options.table)
    )


def _run_search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the documents most similar to a question."""
    index = SearchIndex(_get_store(spark, options), options.embedder)
    hits = with_previews(
        index.search(options.question, options.num_results, _get_filters(options))
    )
    ranked_hits = hits.select("rank", "score", *FILTER_COLUMNS, "one_line").orderBy(
        "rank"
    )
    ranked_hits.show(options.num_results, truncate=False)


def _run_ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a question with a language model, using the most similar documents as context."""
    index = SearchIndex(_get_store(spark, options), options.embedder)
    print(
        ask(
            index,
            options.question,
            options.model,
            options.num_results,
            _get_filters(options),
            options.system_prompt,
        )
    )


def _run_answer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer every question in the questions table with a language model and store the answers."""
    index = SearchIndex(_get_store(spark, options), options.embedder)
    answers = store_answers(
        index,
        read_input(spark, options.data, "questions"),
        options.model,
        options.system_prompt,
    )
    answers.drop("messages", "hit_ids").show(truncate=60)


def _get_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(
        spark,
        options.root,
        options.workspace,
        {options.env: options.schema} if options.schema else {},
    )


def _get_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return _get_workspace(spark, options).store(options.env)


def _get_run_settings(options: argparse.Namespace) -> dict[str, object]:
    publish_config = PublishConfig(options.embedder, options.summary_parts)
    return {
        "end_week": options.end_week,
        "n_weeks": options.weeks,
        "publishing": publish_config,
    }


def _get_filters(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(options).items()
        if name in FILTER_COLUMNS and value is not None
    }
