"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.league import write_table, write_tables
from tipoff.plans.result_feed_sql import LATEST_RESULTS
from tipoff.plans.scoring import score_upcoming_games
from tipoff.session import STREAM_SETTINGS
from tipoff.sources.outputs import StoredTable
from tipoff.sources.partitioned import PartitionedTable
from tipoff.streaming import final_tables_sql as sql
from tipoff.streaming import predictions, results, standings
from tipoff.streaming.runner import TriggerConfig

STREAMS = {
    results.stream_clean_games: (["games"], sql.DISTINCT_COMPLETE_GAMES),
    results.stream_latest_results: (["game_updates"], LATEST_RESULTS),
    results.stream_team_means: (["game_updates"], sql.SEASON_MEANS_OF_FEED),
    standings.stream_current_standings: (["ranking"], sql.CURRENT_STANDINGS),
    standings.stream_standings_lookup: (
        ["games", "ranking"],
        sql.STANDINGS_OF_COMPLETE_GAMES,
    ),
    predictions.stream_forecast_auc: (["forecasts"], sql.MONTHLY_FORECAST_AUC),
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_input_batch(data_dir, league, tables, batch_id):
    """Write one third of each table's shuffled rows as a new input file."""
    for table in tables:
        rows = random.Random(5).sample(league[table], len(league[table]))
        write_table(
            data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            rows[batch_id::3],
        )


def crash_after_write(write_fn):
    def write_and_crash(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise InterruptedError

    return write_and_crash


def run_with_crash_recovery(stream, spark, league, tables, tmp_path, monkeypatch):
    """Process the first input batch, crash right after a write in the next run, then restart."""
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    write_tables(
        data_dir, {name: rows for name, rows in league.items() if name not in tables}
    )
    write_input_batch(data_dir, league, tables, 0)
    stream(spark, data_dir, output_dir)
    for batch_id in (1, 2):
        write_input_batch(data_dir, league, tables, batch_id)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        for table_cls in (StoredTable, PartitionedTable):
            patch.setattr(table_cls, "upsert", crash_after_write(table_cls.upsert))
        if stream is results.stream_clean_games:
            # This stream writes through Spark's file sink, so inject a mid-batch failure instead.
            failing_filter = F.assert_true(F.col("row_no") % 7 > 0).isNull()
            patch.setattr(
                results, "drop_incomplete", lambda df: df.filter(failing_filter)
            )
        stream(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    return stream(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("stream", STREAMS)
def test_single_batch_matches_sql(spark, sample_dir, stream):
    assert_matches_sql(stream(spark, sample_dir), STREAMS[stream][1], sample_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_micro_batches_recover_from_crash(
    spark, league, league_dir, tmp_path, monkeypatch, stream
):
    tables, expected_sql = STREAMS[stream]
    result_df = run_with_crash_recovery(
        stream, spark, league, tables, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, expected_sql, league_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_empty_source_returns_empty_result(spark, league, league_dir, tmp_path, stream):
    tables, expected_sql = STREAMS[stream]
    write_tables(
        tmp_path, {name: rows for name, rows in league.items() if name not in tables}
    )
    for table in tables:
        (tmp_path / f"{table}.parquet").mkdir()
    assert_matches_sql(
        stream(spark, tmp_path), f"FROM ({expected_sql}) LIMIT 0", league_dir
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, league_dir, tmp_path
):
    results.stream_latest_results(spark, league_dir, tmp_path)
    assert (
        "RocksDB"
        in (tmp_path / "stream_latest_results/checkpoint/offsets/0").read_text()
    )
    assert not STREAM_SETTINGS.keys() & spark.conf.getAll.keys()


def test_monthly_auc_is_independent_of_session_time_zone(spark, league_dir, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    monthly_auc_df = predictions.stream_forecast_auc(spark, league_dir)
    assert_matches_sql(monthly_auc_df, sql.MONTHLY_FORECAST_AUC, league_dir)


def test_upcoming_games_are_scored_exactly_once_and_match_batch(
    spark, league, league_dir, tmp_path, monkeypatch
):
    stream = predictions.stream_score_upcoming
    stream_df = run_with_crash_recovery(
        stream, spark, league, ["upcoming_games"], tmp_path, monkeypatch
    )
    model_dir = tmp_path / "output" / "stream_score_upcoming" / "model"
    assert len(list(model_dir.iterdir())) == 1
    batch_df = score_upcoming_games(spark, league_dir, model_dir=model_dir)
    assert_same_rows(stream_df.toArrow(), batch_df.toArrow())
