"""A small league dataset covering edge cases. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tipoff.schemas import GAME_COLUMNS, INPUT_SCHEMAS, STATISTICS

# Skewed key: the guest team is the home team in a third of all games.
GUEST_TEAM_ID = 7_400_000_000
REGULAR_TEAM_IDS = [GUEST_TEAM_ID + offset for offset in range(1, 15)]
INCOMPLETE, UNRANKED, FOLDED, INFINITE, LEAGUE_OF_ONE, UNKNOWN = range(
    GUEST_TEAM_ID + 50, GUEST_TEAM_ID + 56
)
SEASON_STARTS = {2016: 42660, 2017: 43025, 2018: 43390, 2019: 43755}
INT_MAX = 2**31 - 1


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows as one Parquet file with the declared schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for table, rows in tables.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def build_league() -> dict[str, list[dict]]:
    """Generate the rows for all eight input tables."""
    rng = random.Random(7)
    base_games = [
        _random_game(rng, 30_000_000_000 + offset)
        for offset in rng.sample(range(9999), 900)
    ]
    games = base_games + _edge_case_games(rng, base_games)
    rng.shuffle(games)
    recent_games = [
        game for game in games if game["season"] == 2019 and FOLDED not in game.values()
    ]
    return {
        "teams": _teams(rng),
        "games": _add_row_numbers(games),
        "games_recent": recent_games,
        "ranking": _add_row_numbers(_ranking(rng)),
        "game_lines": _game_lines(base_games),
        "game_updates": _game_updates(rng, base_games),
        "upcoming_games": _upcoming_games(rng),
        "forecasts": _forecasts(rng, base_games),
    }


def _add_row_numbers(rows: list[dict]) -> list[dict]:
    return [{**row, "row_no": 10 + 3 * index} for index, row in enumerate(rows)]


def _random_game(
    rng: random.Random, game_id: int, home_id: int = 0, season: int = 0
) -> dict:
    home_id = home_id or (
        GUEST_TEAM_ID if rng.random() < 1 / 3 else rng.choice(REGULAR_TEAM_IDS)
    )
    away_id = rng.choice(
        [team for team in (GUEST_TEAM_ID, *REGULAR_TEAM_IDS) if team != home_id]
    )
    season = season or rng.choice(list(SEASON_STARTS))
    game = {
        "game_date_est": SEASON_STARTS[season] + rng.randrange(220),
        "game_id": game_id,
        "game_status_text": "Final",
        "home_team_id": home_id,
        "visitor_team_id": away_id,
        "season": season,
        "team_id_home": home_id,
        "team_id_away": away_id,
    }
    for side, team in (("home", home_id), ("away", away_id)):
        shooting_pcts = (
            round(rng.uniform(0.3, 0.8), 3) + rng.random() * 1e-4 for _ in range(3)
        )
        points = round(rng.gauss(95 + team * 7 % 17, 11))
        values = (points, *shooting_pcts, rng.randint(15, 30), rng.randint(35, 55))
        game |= {
            f"{name}_{side}": float(value) for name, value in zip(STATISTICS, values)
        }
    return {**game, "home_team_wins": int(game["pts_home"] > game["pts_away"])}


def _edge_case_games(rng: random.Random, base_games: list[dict]) -> list[dict]:
    overrides = [
        *({column: None} for column in GAME_COLUMNS),
        *(
            {"game_status_text": text}
            for text in ("", " ", "NA", "null", "final", "x" * 5000)
        ),
        *(
            {"game_date_est": serial}
            for serial in (0, -5, 60, 20191218, INT_MAX, 42600)
        ),
        *({"home_team_id": team} for team in (INCOMPLETE, UNRANKED, UNKNOWN)),
        *({"visitor_team_id": team} for team in (INCOMPLETE, UNRANKED, UNKNOWN)),
        *({"team_id_away": team} for team in (*REGULAR_TEAM_IDS[:4], UNKNOWN)),
        {"home_team_id": GUEST_TEAM_ID, "visitor_team_id": GUEST_TEAM_ID},
        {"home_team_id": INFINITE, "reb_home": inf},
        {"pts_home": nan},
        {"ft_pct_away": nan, "season": None},
        {"team_id_home": UNKNOWN},
        {"home_team_wins": 2},
        {"home_team_wins": 0, "pts_home": 200.0},
        {"home_team_wins": 1, "pts_home": 20.0},
    ]
    edge_cases = [{**game, **override} for game, override in zip(base_games, overrides)]
    edge_cases += [{**base_games[90], "ast_home": zero} for zero in (0.0, -0.0)]
    edge_cases += [
        _random_game(rng, 1, FOLDED, 2017),
        _random_game(rng, 2, LEAGUE_OF_ONE, 2019),
    ]
    edge_cases += [{**base_games[91], "season": INT_MAX, "home_team_id": UNKNOWN}]
    return edge_cases + base_games[100:120] + [base_games[0]] * 150


def _teams(rng: random.Random) -> list[dict]:
    string_columns = [
        f.name for f in INPUT_SCHEMAS["teams"] if f.dataType.typeName() == "string"
    ]
    teams = {
        team: {
            **dict.fromkeys(string_columns, "Zürich"),
            "team_id": team,
            "league_id": {GUEST_TEAM_ID: 0, LEAGUE_OF_ONE: 9}.get(team, 1 + team % 2),
            "min_year": 1950,
            "max_year": 19,
            "yearfounded": rng.randint(1946, 2002),
            "arenacapacity": rng.randint(15_000, 22_000),
            "conference": rng.randint(0, 1),
        }
        for team in (
            GUEST_TEAM_ID,
            *REGULAR_TEAM_IDS,
            INCOMPLETE,
            UNRANKED,
            FOLDED,
            INFINITE,
            LEAGUE_OF_ONE,
        )
    }
    teams[INCOMPLETE]["headcoach"] = ""
    teams[REGULAR_TEAM_IDS[0]] |= {"arenacapacity": 0, "owner": "NA", "arena": " "}
    return list(teams.values())


def _ranking(rng: random.Random) -> list[dict]:
    rows = []
    for team in (
        *[GUEST_TEAM_ID] * 8,
        *REGULAR_TEAM_IDS,
        INCOMPLETE,
        FOLDED,
        INFINITE,
        LEAGUE_OF_ONE,
    ):
        for season, start in SEASON_STARTS.items():
            for day in range(5, 220, 30):
                wins = rng.randint(1, day)
                losses = rng.randint(1, day)
                rows.append(
                    {
                        "team_id": team,
                        "league_id": 1,
                        "season_id": season,
                        "standingsdate": start + day,
                        "conference": "East",
                        "team": "Zürich",
                        "g": wins + losses,
                        "w": wins,
                        "l": losses,
                        "w_pct": round(wins / (wins + losses), 3),
                        "home_record": "3-Feb",
                        "road_record": "NA",
                    }
                )
    rng.shuffle(rows)
    overrides = [{column: None} for column in rows[0]] + [
        {"w_pct": nan},
        {"road_record": ""},
    ]
    for row, override in zip(rows, overrides * 2):
        row |= override
    return rows + rows[-10:]


def _game_lines(base_games: list[dict]) -> list[dict]:
    def to_csv(
        game: dict, columns: Sequence[str] = GAME_COLUMNS, **overrides: str
    ) -> str:
        return ",".join(
            overrides.get(name, str(game.get(name, "extra"))) for name in columns
        )

    game = base_games[0]
    header = ",".join(GAME_COLUMNS)
    reversed_cols = GAME_COLUMNS[::-1]
    statuses = (
        '"Final, 2OT"',
        '"a ""b"""',
        '""',
        "",
        " ",
        "NA",
        'a"b',
        '"open',
        '"a"b',
        '""""',
    )
    decimals = (
        "NA",
        " 1",
        '"0,455"',
        "1e5",
        ".5",
        "5.",
        "+1",
        "NaN",
        "",
        '"21"',
        "-0.0",
        "٣",
    )
    integers = ("2147483647", "2147483648", "-2147483648", "1.0", "007", "9" * 30, "1 ")
    files = {
        "plain.csv": [
            header,
            *map(to_csv, base_games[:200]),
            to_csv(game),
            "",
            header,
            to_csv(game)[:40],
        ],
        "windows.csv": [
            f"\ufeff{header.upper()}\r",
            f"{to_csv(game)}\r",
            "\r",
            f"{to_csv(game)}\r\r",
        ],
        "backwards.csv": [
            ",".join(reversed_cols),
            to_csv(game, reversed_cols),
            f"{to_csv(game, reversed_cols)},",
        ],
        "wider.csv": [
            f'x,"{header}'.replace("t,", 't",', 1) + ",x",
            f"a,{to_csv(game)},b",
        ],
        "cells.csv": [
            header,
            *(to_csv(game, game_status_text=status) for status in statuses),
            *(to_csv(game, pts_home=text) for text in decimals),
            *(to_csv(game, season=text) for text in integers),
            to_csv(game, game_id="x", reb_away="y"),
            to_csv(game, game_status_text='"' + 'long, ""note"" ' * 20_000 + '"'),
        ],
        "narrow.csv": [",".join(GAME_COLUMNS[1:]), to_csv(game, GAME_COLUMNS[1:])],
        "twice.csv": [f"{header},SEASON", f"{to_csv(game)},1"],
        "long_s.csv": [header.replace("season", "ſeason"), to_csv(game)],
        "malformed.csv": [f'{header},"', to_csv(game)],
        "empty_header.csv": ["", header, to_csv(game)],
        "header_only.csv": [header],
    }
    return [
        {"file_name": name, "line_no": 4 + 2 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _game_updates(rng: random.Random, base_games: list[dict]) -> list[dict]:
    game_ids = [game["game_id"] for game in base_games[:80]] + list(range(100, 140))
    updates = [_random_game(rng, rng.choice(game_ids)) for _ in range(300)]
    # Reassign a team's only recent game (id 2); insert a new game (id 3), then reassign it too.
    updates += [_random_game(rng, game_id, GUEST_TEAM_ID, 2019) for game_id in (2, 3)]
    updates.insert(0, _random_game(rng, 3, UNKNOWN, 2019))
    for update_id, update in enumerate(updates):
        hours = update_id if update["game_id"] == 3 else rng.randrange(6)
        update |= {
            "update_id": update_id,
            "sent_at": datetime(2020, 3, 2) + timedelta(hours=hours),
        }
    overrides = [
        {"home_team_wins": None},
        {"sent_at": None},
        {"pts_away": nan},
        {"game_id": None},
    ]
    for update, override in zip(updates[1:], overrides * 8):
        update |= override
    shuffled_updates = updates[1:-1] + updates[40:60]
    rng.shuffle(shuffled_updates)
    return [updates[0], *shuffled_updates, updates[-1]]


def _upcoming_games(rng: random.Random) -> list[dict]:
    games = [_random_game(rng, 30_000_010_000 + offset) for offset in range(40)]
    games = [
        {**game, "season": 2020, "game_date_est": 44100 + rng.randrange(99)}
        for game in games
    ]
    overrides = [
        *({column: None} for column in INPUT_SCHEMAS["upcoming_games"].names),
        *(
            {"home_team_id": team}
            for team in (INCOMPLETE, UNRANKED, FOLDED, INFINITE, UNKNOWN)
        ),
        *({"game_date_est": serial} for serial in (44300, 20201101, 60)),
        {"visitor_team_id": LEAGUE_OF_ONE},
    ]
    return (
        games
        + [{**game, **override} for game, override in zip(games, overrides)]
        + games[:5]
    )


def _forecasts(rng: random.Random, base_games: list[dict]) -> list[dict]:
    forecasters = {
        "sharp": lambda game: rng.gauss(game["home_team_wins"], 1),
        "sharp ": lambda game: 100 * rng.random(),
        "Stars": lambda game: float(rng.randint(0, 3) + game["home_team_wins"]),
        "évens": lambda game: 0.5,
        "flat": lambda game: rng.choice([0.0, -0.0]),
        "": lambda game: rng.choice([inf, -inf, 1e300, nan, None, 0.2]),
    }
    rows = [
        {
            "game_id": game["game_id"],
            "forecaster": name,
            "issued_at": datetime(2019, 1, 31, 23, 30)
            + timedelta(days=rng.randrange(70)),
            "score": score(game),
        }
        for name, score in forecasters.items()
        for game in (base_games if name == "sharp" else base_games[:120])
    ]
    overrides = [
        {"game_id": None},
        {"game_id": 5},
        {"forecaster": None},
        {"issued_at": None},
    ]
    rows += [{**rows[0], **override} for override in overrides] + [rows[1]] * 700
    rows += [{**rows[200], "forecaster": "one game"}] * 7
    rng.shuffle(rows)
    return rows
