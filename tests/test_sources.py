import gzip
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.league import write_tables
from tipoff.plans import features_sql
from tipoff.plans.features import matchup_features
from tipoff.plans.loads import load_games
from tipoff.schemas import GAME_COLUMNS
from tipoff.sources import outputs
from tipoff.sources.inputs import SchemaError, read_input, read_input_stream
from tipoff.sources.outputs import (
    StoredTable,
    current_paths,
    read_csv_report,
    write_csv_report,
)
from tipoff.sources.partitioned import PartitionedTable
from tipoff.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_folder,
    short_lived_scratch,
)


def export_csv(source_dir, table, target_dir):
    """Export a table as spreadsheet-style CSV: upper-case headers, CRLF and no row numbers."""
    pdf = pd.read_parquet(
        Path(source_dir) / f"{table}.parquet", dtype_backend="pyarrow"
    )
    pdf = pdf.drop(columns="row_no", errors="ignore").rename(columns=str.upper)
    pdf.iloc[:, ::-1].to_csv(
        target_dir / f"{table}.csv", index=False, lineterminator="\r\n"
    )


@pytest.mark.parametrize("read", [read_input, read_input_stream])
def test_missing_column_or_wrong_type_raises_schema_error(
    spark, league_dir, tmp_path, read
):
    teams = pd.read_parquet(f"{league_dir}/teams.parquet")
    teams.drop(columns="owner").to_parquet(tmp_path / "teams.parquet")
    with pytest.raises(SchemaError, match="absent columns owner"):
        read(spark, tmp_path, "teams")
    teams.assign(conference="East").to_parquet(tmp_path / "teams.parquet")
    with pytest.raises(SchemaError, match="conference is string"):
        read(spark, tmp_path, "teams")


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="games.csv"):
        read_input(spark, tmp_path, "games")


def test_csv_and_parquet_inputs_produce_same_features(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200k")
    for table in ("games", "teams", "ranking", "games_recent"):
        export_csv(sample_dir, table, tmp_path)
    assert_matches_sql(
        matchup_features(spark, tmp_path), features_sql.MATCHUP_FEATURES, sample_dir
    )


def test_read_input_rejects_malformed_number_in_csv(spark, tmp_path):
    # The malformed value is synthetic test data.
    lines = [
        "game_id,game_date_est,home_team_id,visitor_team_id,season",
        "1,44100,2,3,twenty",
    ]
    (tmp_path / "upcoming_games.csv").write_text("\n".join(lines))
    with pytest.raises(PySparkException, match="column season: twenty"):
        read_input(spark, tmp_path, "upcoming_games").collect()


@pytest.mark.parametrize(
    ("cells", "complaint"),
    [
        ({"pts_home": "12d"}, "pts_home: 12d"),
        ({"ast_home": "0x1p3"}, "ast_home: 0x1p3"),
        ({"game_id": "", "reb_away": "abc"}, "reb_away: abc"),
    ],
)
def test_load_games_rejects_malformed_numbers(spark, tmp_path, cells, complaint):
    # The malformed values are synthetic test data.
    row = dict.fromkeys(GAME_COLUMNS, "1") | {"fg_pct_home": "4.5E-1"} | cells
    (tmp_path / "games.csv").write_text(f"{','.join(row)}\n{','.join(row.values())}")
    with pytest.raises(PySparkException, match=complaint):
        load_games(spark, tmp_path)


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "games.csv").mkdir()
    files = {
        "a 100% [x].csv": GAME_COLUMNS,
        "b.csv.gz": GAME_COLUMNS[::-1],
        "c.csv": GAME_COLUMNS,
    }
    for index, (name, columns) in enumerate(files.items()):
        values = (str(10 + index) if column == "game_id" else "1" for column in columns)
        text = f"{','.join(columns)}\n{','.join(values)}\n".encode()
        (tmp_path / "games.csv" / name).write_bytes(
            gzip.compress(text) if "gz" in name else text
        )
    rows = read_input(spark, tmp_path, "games").select("row_no", "game_id").collect()
    assert sorted(rows) == [(0, 10), (1, 11), (2, 12)]


def test_raw_files_are_read_as_numbered_lines(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    files = {
        "a.csv": [f"line {number}\r" for number in range(900)],
        "b.csv": ["head", "", "x"],
    }
    (tmp_path / "game_lines.csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "game_lines.csv" / name).write_bytes("\n".join(lines).encode())
    rows = sorted(read_input(spark, tmp_path, "game_lines").collect())
    assert [(Path(name).name, number, text) for name, number, text in rows] == [
        (name, number, text)
        for name in files
        for number, text in enumerate(files[name], start=1)
    ]


def test_read_input_ignores_extra_columns_and_column_name_case(spark, league, tmp_path):
    write_tables(tmp_path, {"teams": league["teams"]})
    expected = read_input(spark, tmp_path, "teams").collect()
    teams = pd.read_parquet(tmp_path / "teams.parquet").assign(mascot="owl")
    teams.rename(columns=str.upper).to_parquet(tmp_path / "teams.parquet")
    assert read_input(spark, tmp_path, "teams").collect() == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    overrides = {CHECKPOINT_DIR_KEY: str(tmp_path)}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_removes_only_directories_created_inside_it(spark, folder):
    outer_dir = scratch_folder(spark)
    with short_lived_scratch():
        inner_dir = scratch_folder(spark)
        assert inner_dir.exists()
    folder.remove_temporary()
    assert not inner_dir.exists()
    assert outer_dir.exists() and scratch_folder(spark).exists() and folder.exists()


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_upserts_update_insert_and_delete_keys_across_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", 3)
    table = StoredTable(folder, ["key"])
    initial_df = table.replace(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    )
    table.upsert(make_key_value_df(spark, (1, "e"), (4, "f")))
    table.upsert(
        make_key_value_df(spark, (2, None), (4, "g")), delete=F.col("value").isNull()
    )
    assert sorted(table.read().collect()) == [(1, "e"), (3, "d"), (4, "g")]
    table.upsert(make_key_value_df(spark, (2, "h")))
    assert len(current_paths(folder)) == 1
    assert sorted(table.read().collect()) == [(1, "e"), (2, "h"), (3, "d"), (4, "g")]
    assert initial_df.count() == 4


def test_only_affected_partitions_are_read_and_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", 2)
    table = PartitionedTable(folder, ["key"], "key div 10")
    table.replace(
        make_key_value_df(spark, (1, "a"), (2, "b"), (11, "c"), (21, "d"), (31, "e"))
    )
    table.upsert(make_key_value_df(spark, (1, "f"), (11, "g"), (21, "h")))
    batch_df = make_key_value_df(spark, (3, "i"), (11, None))
    table.upsert(batch_df, delete=F.col("value").isNull())
    assert sorted(table.read().collect()) == [
        (1, "f"),
        (2, "b"),
        (3, "i"),
        (21, "h"),
        (31, "e"),
    ]
    assert [Path(path).name for path in folder.glob("*-compacted/part=*")] == [
        "part=0",
        "part=1",
    ]

    reopened = PartitionedTable(folder, ["key"], "0")
    files = reopened.read(reopened.partitions_of(batch_df)).inputFiles()
    assert files and all("-compacted/part=0/" in file for file in files)
    assert reopened.read([7]).collect() == []


@pytest.mark.parametrize(
    "kind", [StoredTable, partial(PartitionedTable, partitioning="key")]
)
def test_failed_write_leaves_table_unchanged(spark, folder, kind):
    table = kind(folder, ["key"])
    table.replace(make_key_value_df(spark, (1, "a")))
    failing_df = make_key_value_df(spark, (1, "b")).withColumn(
        "value", F.raise_error("stop").cast("string")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().collect() == [(1, "a")]
    table.upsert(make_key_value_df(spark, (1, "c")))
    assert table.read().collect() == [(1, "c")]


def test_csv_report_round_trip_preserves_order_arrays_and_precision(spark, folder):
    rows = [(3, ['a,"b"', "c\\"], [0.1 + 0.2], 1 / 3), (1, [], [1e-300], None)]
    report = spark.createDataFrame(
        rows, "k int, names array<string>, xs array<double>, x double"
    )
    write_csv_report(report.limit(1), folder)
    write_csv_report(report, folder)
    assert read_csv_report(folder, report.schema).collect() == rows
