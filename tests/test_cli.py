"""End-to-end CLI tests, from option parsing to job output."""

from datetime import UTC, datetime, timedelta

import pytest

from fallwatch import cli
from tests.builders import at, risk, saved, make_step_test, write_dataset
from tests.compare import to_sorted_tuples


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_dataset(
        tmp_path / "data",
        risk_events=[risk("a@example.com", 2.5)],
        store_changes=[saved("a@example.com", "1944-01-02")],
        step_tests=[
            make_step_test("a@example.com", seconds, at(hours=seconds))
            for seconds in (30, 32, 36, 40)
        ],
    )


@pytest.fixture
def command(spark):
    return lambda *args: cli.execute(spark, cli.parse_options(list(map(str, args))))


def test_publish_and_consume(spark, command, data_dir, tmp_path):
    topic_args = [
        "--risk",
        f"{data_dir}/risk_events.parquet",
        "--changes",
        f"{data_dir}/store_changes.parquet",
    ]

    def build_output_args(name):
        return [
            "--output",
            tmp_path / name,
            "--checkpoint",
            tmp_path / f"{name}-checkpoint",
            "--until-caught-up",
        ]

    command(
        "publish-enriched-scores",
        *topic_args,
        "--score-as-text",
        *build_output_args("published"),
    )
    command(
        "emit-published-scores",
        "--published",
        tmp_path / "published",
        *build_output_args("consumed"),
    )
    message = '{"customer":"a@example.com","score":"2.5","email":"a@example.com","birthYear":"1944"}'
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "published"))) == [
        ("a@example.com", message)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "consumed")).select("score", "birthYear")
    ) == [(2.5, "1944")]


def test_calculate_scores(spark, command, data_dir, tmp_path):
    command(
        "calculate-scores",
        "--step-tests",
        f"{data_dir}/step_tests.parquet",
        "--output",
        tmp_path / "scores",
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "scores")).select("score")
    ) == [(7.0,)]


def test_report_prints_to_console_by_default(command, data_dir, capsys):
    command("customer-risk-summary", "--data-dir", data_dir)
    assert "a@example.com" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    parse = cli.parse_options
    hourly_options = parse(
        "monitor-hours --risk r --output o --checkpoint c --late-after 90m --source-option a=b=c".split()
    )
    assert (hourly_options.late_after, hourly_options.source_option) == (
        timedelta(minutes=90),
        [("a", "b=c")],
    )
    daily_options = parse(
        "refresh-daily-summary --risk r --output o --load 3 --start 2025-04-01".split()
    )
    assert (daily_options.load, daily_options.start, daily_options.end) == (
        3,
        datetime(2025, 4, 1, tzinfo=UTC),
        None,
    )


def test_checkpoint_is_required_except_for_console_sink(
    command, data_dir, tmp_path, capsys
):
    command(
        "emit-scores", "--risk", f"{data_dir}/risk_events.parquet", "--until-caught-up"
    )
    with pytest.raises(SystemExit):
        command(
            "emit-scores",
            "--risk",
            f"{data_dir}/risk_events.parquet",
            "--output",
            tmp_path / "scores",
        )
    assert "needs --checkpoint" in capsys.readouterr().err


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
