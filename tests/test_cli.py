import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from dockcast.cli import main
from dockcast.search.answers import ChatModel
from dockcast.sources.catalog import create_scratch_schema
from tests.helpers import create_df

REPEATS_ITS_INSTRUCTIONS = ChatModel(
    "parrot", lambda: lambda messages, **_: messages[0]["content"]
)


@pytest.fixture
def stored(workspace):
    return ["--root", workspace.root, "--workspace", workspace.name, "--env", "acc"]


def test_refresh_then_search_and_ask(awkward_dir, stored, capsys):
    main(
        ["refresh", "--data", awkward_dir, "--end-week", "52", "--weeks", "3", *stored]
    )
    assert "'network_summary': 3" in capsys.readouterr().out
    main(
        [
            "search",
            "capacity",
            "-k",
            "1",
            "--week",
            "51",
            "--doc-type",
            "network_summary",
            *stored,
        ]
    )
    assert "Week 51 - Network Summary" in capsys.readouterr().out
    model = "dockcast.search.stand_ins:FIRST_LINE_MODEL"
    main(
        [
            "ask",
            "capacity",
            "--week",
            "51",
            "--warehouse",
            "Hub",
            "--model",
            model,
            *stored,
        ]
    )
    assert (
        capsys.readouterr().out == "[1] Type: warehouse | Warehouse: Hub | Week: 51\n"
    )
    main(["answer", "--data", awkward_dir, "--model", model, *stored])
    assert "stand-in-first-line" in capsys.readouterr().out


def test_generate(awkward_dir, stored, capsys):
    main(["generate", "--data", awkward_dir, "--weeks", "2", *stored])
    assert "forecast_rows=24" in capsys.readouterr().out


def test_generated_demo_network_persists_across_processes(stored, tmp_path, capsys):
    command = [
        sys.executable,
        "-m",
        "dockcast",
        "generate",
        "--end-week",
        "32",
        *stored,
    ]
    environment = os.environ | {
        "PYTHONPATH": os.pathsep.join(map(os.path.abspath, sys.path))
    }
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=environment, text=True, timeout=600
    )
    assert (
        "forecast_rows=240, documents={'warehouse': 240, 'network_summary': 10}"
        in stdout
    )
    main(["search", "capacity", "--week", "32", "--warehouse", "Depot 17", *stored])
    assert "Week 32 - Warehouse Depot 17" in capsys.readouterr().out
    main(["generate", "--end-week", "32", *stored])
    assert "index_entries={'rows': 0" in capsys.readouterr().out


def test_catch_up_is_idempotent(awkward_dir, stored, capsys):
    main(["catch-up", "--data", awkward_dir, *stored])
    assert "'embedded': 0" not in capsys.readouterr().out
    main(["catch-up", "--data", awkward_dir, *stored])
    assert "'embedded': 0" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "week_calendar" in capsys.readouterr().out
    main(
        [
            "query",
            "week_calendar",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "weeks"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "weeks")).count() == 10


def test_accepts_custom_schema_table_and_system_prompt(spark, stored, capsys):
    schema = create_scratch_schema(spark)
    create_df(
        spark, "kb_documents", [("a", 1, "A", "memo", "The gate is shut.")]
    ).write.saveAsTable(f"{schema}.notes")
    main(["follow", f"{schema}.notes", "--schema", schema, *stored])
    assert spark.table(f"{schema}.knowledge_base_index").count() == 1
    model = "tests.test_cli:REPEATS_ITS_INSTRUCTIONS"
    main(
        [
            "ask",
            "gate",
            "--model",
            model,
            "--system-prompt",
            "Be brief.",
            "--schema",
            schema,
            *stored,
        ]
    )
    assert capsys.readouterr().out.endswith("Be brief.\n")


def test_first_readme_example_runs(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search("```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example.replace("/tmp/dockcast-demo", str(tmp_path)), {})
    assert "Warehouse: Depot 5 | Week: 32: Utilization:" in capsys.readouterr().out
