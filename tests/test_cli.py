import pytest

from tipoff.cli import build_parser, run
from tipoff.jobs import JOBS
from tipoff.plans.csv_exports import NumericParseError


def run_command(spark, *args):
    run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_writes_report_and_prints_output_path(spark, league_dir, tmp_path, capsys):
    run_command(
        spark, "missing_value_report", "--input", league_dir, "--output", tmp_path
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 69


def test_prints_rows_when_output_dir_is_omitted(spark, league_dir, capsys):
    run_command(
        spark, "stream_current_standings", "--input", league_dir, "--files-per-batch", 1
    )
    assert "standingsdate" in capsys.readouterr().out


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["load_teams", "--input", "exports", "--strict"])
