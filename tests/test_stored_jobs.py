"""Jobs that write tables are idempotent, independent of batching, and recover from failures."""

from collections import Counter

import pytest

from tests.compare import assert_matches_sql, run_sql
from tests.league import write_tables
from tipoff.plans import csv_exports, csv_exports_sql, loads, loads_sql, result_feed_sql
from tipoff.plans.result_feed import (
    IncrementalTeamMeans,
    refresh_recent_means,
    upsert_game_results,
)
from tipoff.sources.outputs import StoredTable, current_paths
from tipoff.sources.partitioned import PartitionedTable

MERGES = [
    (upsert_game_results, result_feed_sql.MERGED_GAME_RESULTS),
    (refresh_recent_means, result_feed_sql.REFRESHED_RECENT_MEANS),
]


def test_load_rerun_overwrites_table(spark, league, league_dir, folder, tmp_path):
    loads.load_games(spark, league_dir, folder.path)
    subset_dir = write_tables(tmp_path / "fewer", {"games": league["games"][:50]})
    loads.load_games(spark, subset_dir, folder.path)
    assert_matches_sql(
        StoredTable(folder / "clean_games").read(), loads_sql.CLEAN_GAMES, subset_dir
    )


def test_every_data_line_is_ingested_or_quarantined_once(spark, league_dir, folder):
    for _ in range(2):
        csv_exports.ingest_game_csv(spark, league_dir, folder.path)
    audit = run_sql(csv_exports_sql.CSV_FILE_AUDIT, league_dir).to_pandas()
    rejected = StoredTable(folder / "rejected_lines").read().collect()
    assert StoredTable(folder / "ingested_games").read().count() == audit.accepted.sum()
    assert Counter(line.reason for line in rejected) == dict(
        audit[list(csv_exports.REASONS)].sum()
    )
    assert ("narrow.csv", 6, "bad_header") in [line[:3] for line in rejected]


def test_strict_cast_reports_first_invalid_cell(spark, league, league_dir, tmp_path):
    with pytest.raises(
        csv_exports.NumericParseError, match="cells.csv, line 26: column pts_home"
    ):
        csv_exports.cast_all_double(spark, league_dir, strict=True)
    valid_dir = write_tables(tmp_path, {"game_lines": league["game_lines"][:11]})
    assert csv_exports.cast_all_double(spark, valid_dir, strict=True).count() == 10


@pytest.mark.parametrize(("merge", "sql"), MERGES, ids=["results", "means"])
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, league, league_dir, tmp_path, merge, sql
):
    feed = league["game_updates"]
    for batch_id, batch in enumerate([feed[:100], feed[220:], feed[80:220], feed]):
        data_dir = write_tables(
            tmp_path / f"input{batch_id}", {**league, "game_updates": batch}
        )
        merged_df = merge(spark, data_dir, tmp_path / "output")
        if batch_id >= 2:
            assert_matches_sql(merged_df, sql, league_dir)


def test_refresh_recovers_from_failure_between_writes(
    spark, league_dir, tmp_path, monkeypatch
):
    original_upsert = PartitionedTable.upsert

    def fail_on_games_upsert(table, *args, **kwargs):
        if table.folder.path.endswith("games"):
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "upsert", fail_on_games_upsert)
        refresh_recent_means(spark, league_dir, tmp_path)
    means_df = refresh_recent_means(spark, league_dir, tmp_path)
    assert_matches_sql(means_df, result_feed_sql.REFRESHED_RECENT_MEANS, league_dir)


def test_refresh_writes_only_affected_teams(spark, league, folder, tmp_path):
    update = league["game_updates"][0]
    data_dir = write_tables(tmp_path / "input", {**league, "game_updates": [update]})
    refresh_recent_means(spark, data_dir, folder.path)
    _, changes_path = current_paths(
        IncrementalTeamMeans(folder / "recent_means").means.folder
    )
    assert dict(
        spark.read.parquet(changes_path).select("side", "team_id").collect()
    ) == {
        "home": update["home_team_id"],
        "away": update["team_id_away"],
    }
