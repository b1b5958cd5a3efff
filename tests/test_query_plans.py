"""Test physical plan properties that results on small inputs would not reveal."""

import inspect
import re

import pytest

from scoresheet.catalog import jobs
from scoresheet.operators.records import assemble_games
from scoresheet.plans.exports import converter_disagreements
from scoresheet.sources.tables import load_table
from tests.support import settings

# Jobs that write no output, so the returned plan covers either the whole job or its final step.
READ_ONLY_JOBS = [
    name
    for name, job in jobs().items()
    if ".plans." in job.__module__ and "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, folders, capsys):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""

    def explain(job_name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            jobs()[job_name](spark, folders["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udfs_nested_loops_or_forced_broadcasts(plan_of, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|Broadcast", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "tags"),
    [
        ("outcomes_by_elo", ["Result", "WhiteElo"]),
        ("outcomes_by_time_category", ["Result", "TimeControl", "WhiteElo"]),
        ("top_openings", ["Opening", "Result", "TimeControl", "WhiteElo"]),
    ],
)
def test_report_parses_only_required_tags_once_each(plan_of, name, tags):
    plan = plan_of(name)
    assert sorted(re.findall(r"\\n\\\[(\w+) ", plan)) == tags
    assert "StringStartsWith(block_text,[Event )" in plan
    assert "ReadSchema: struct<block_text:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["movetext_result_check", "opening_tree", "game_length_by_tier", "clock_usage"],
)
def test_movetext_is_not_shuffled(plan_of, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
    assert exchange_inputs and not any(
        "movetext#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    ("name", "order", "divider"),
    [
        ("converter_disagreements", "line_pos", "_chunk"),
        ("player_win_streaks", "started_at", "_chunk"),
        ("rematch_colour_swap", "started_at", "slot"),
    ],
)
def test_row_level_windows_subpartition_their_groups(plan_of, name, order, divider):
    partitionings = re.findall(
        rf"windowspecdefinition\(([^()]*?){order}#\w+ ASC", plan_of(name)
    )
    assert partitionings and all(divider in keys for keys in partitionings)


@pytest.mark.parametrize("assemble", [assemble_games, converter_disagreements])
def test_line_assembly_scans_twice_and_joins_once(spark, folders, capsys, assemble):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assemble(load_table(spark, folders["sf0.001"], "pgn_lines")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
