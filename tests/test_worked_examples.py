"""Analytics tests with hand-computed results. The data includes a tie, an unknown week and a duplicate game."""

import pytest

from gridledger.queries import discover_queries
from tests.rows import (
    POST,
    REGULAR,
    aliases,
    at,
    event,
    game,
    make_response,
    season_id,
    seasons,
    teams,
    values,
    write_tables,
)

AUKS, BEES, CROWS, OLD_AUKS = 1, 2, 3, 4


def super_bowl(game_id, home, away, score, year):
    return game(
        game_id,
        home,
        away,
        score,
        season_id=season_id(year, POST),
        week_number=5,
        round_name="Super Bowl",
    )


# Listed in chronological order, which differs from game_id order.
GAMES = [
    game(9, OLD_AUKS, BEES, (20, 17), 2017),
    game(10, OLD_AUKS, BEES, (20, 17), 2017),
    game(3, BEES, CROWS, (10, 10), 2017, week_number=2),
    game(1, CROWS, AUKS, (7, 3), 2017, week_number=None),
    super_bowl(2, AUKS, CROWS, (20, 17), 2017),
    game(4, AUKS, OLD_AUKS, (7, 3), 2020),
    game(5, AUKS, BEES, (None, 3), 2020, week_number=2),
    game(7, BEES, AUKS, (17, 20), 2020, week_number=3),
    super_bowl(6, CROWS, AUKS, (17, 20), 2020),
    super_bowl(8, BEES, CROWS, (10, 10), 2020),
]
RESPONSES = [
    make_response(
        1,
        2017,
        event(2017, home="Old Auks", home_score=21) | {"id": 5},
        fetched_at=at(days=1),
    ),
    make_response(
        2,
        2017,
        event(2017, home="Old Auks") | {"id": "5"},
        event(2017, REGULAR, None, "Crows", 7, 3, "Auks"),
    ),
    make_response(3, 2017, event(2017) | {"id": 5}, http_status=500),
    make_response(4, 2018, body="{}"),
    make_response(
        5, 2020, event(week=9, home_score=20) | {"id": 6}, event(week=9) | {"id": 6}
    ),
    make_response(6, 2020, *[event(week=2, home_score="PPD", away_score=3)] * 1000),
    make_response(7, 2021, body="<html>"),
]
EXPECTED = {
    # Auks: W W L W W W. Bees: L L T L T. Crows: T W L L T.
    "franchise_streaks": [
        ("Auks", 3, 2, 6, 1, "W", 3),
        ("Bees", 0, None, None, 2, "T", 1),
        ("Crows", 1, 1, 1, 2, "T", 1),
    ],
    "franchise_recent_form": [
        ("Auks", 1, 2, 2, 2, 3),
        ("Auks", 2, 3, 2, 2, 2 / 3),
        ("Auks", 6, 5, 4, 4, 8 / 5),
        ("Auks", 7, 4, 3, 3, 5 / 4),
        ("Auks", 9, 0, 0, 0, None),
        ("Auks", 10, 1, 1, 1, 3),
        ("Bees", 3, 2, 0, 0, -3),
        ("Bees", 7, 3, 0, 0, -2),
        ("Bees", 8, 4, 0, 0, -9 / 4),
        ("Bees", 9, 0, 0, 0, None),
        ("Bees", 10, 1, 0, 0, -3),
        ("Crows", 1, 1, 0, 0, 0),
        ("Crows", 2, 2, 1, 1, 2),
        ("Crows", 3, 0, 0, 0, None),
        ("Crows", 6, 3, 1, 1, 1 / 3),
        ("Crows", 8, 4, 1, 1, -2 / 4),
    ],
    "season_standings": [
        (2017, "Auks", 2, 1, 0, 43, 41, 1, (0 + 0 + 1 / 2) / 3),
        (2017, "Bees", 0, 2, 1, 44, 50, 3, (2 / 3 + 2 / 3 + 1 / 2) / 3),
        (2017, "Crows", 1, 0, 1, 17, 13, 2, (0 + 2 / 3) / 2),
        (2020, "Auks", 1, 0, 0, 20, 17, 1, 0),
        (2020, "Bees", 0, 1, 0, 17, 20, 2, 1),
    ],
    "head_to_head_records": [
        ("Auks", "Bees", 3, 3, 0, 0, 60, 51, 2017, 7),
        ("Auks", "Crows", 3, 2, 1, 0, 43, 41, 2017, 6),
        ("Bees", "Crows", 2, 0, 0, 2, 20, 20, 2017, 8),
    ],
    "super_bowl_history": [
        (2, 2017, "Auks", "Crows", 20, 17, 1, None, 2, 1),
        (6, 2020, "Auks", "Crows", 20, 17, 2, 3, 1, 0),
    ],
    "game_score_novelty": [
        (1, 7, 3, 1, True, None, None, 3),
        (2, 20, 17, 3, False, 10, 0, 3),
        (3, 10, 10, 1, True, None, None, 2),
        (4, 7, 3, 2, False, 1, 3, 3),
        (6, 17, 20, 2, False, 7, 0, 4),
        (7, 17, 20, 1, True, None, None, 4),
        (8, 10, 10, 2, False, 3, 3, 4),
        (9, 20, 17, 1, True, None, None, 1),
        (10, 20, 17, 2, False, 9, 0, 1),
    ],
    "scoreline_history": [
        (7, 3, 2, 1, 2017, 4, 2020, 2, 3),
        (10, 10, 2, 3, 2017, 8, 2020, 2, 3),
        (17, 20, 2, 7, 2020, 6, 2020, 1, None),
        (20, 17, 3, 9, 2017, 2, 2017, 1, None),
    ],
    "reconcile_feed_with_store": [
        (2017, REGULAR, 1, "Old Auks", "Bees", 21, 17, "score_differs", 9, 1),
        (2020, REGULAR, 9, "Auks", "Bees", 20, 17, "absent", None, 2),
    ],
    "latest_feed_events": [
        ("5", 1, "Old Auks", "Bees", "21", "17", 2, True),
        ("6", 5, "Auks", "Bees", "20", "17", 2, False),
    ],
    "feed_coverage": [
        *((year, 0, 0, 0, 0, 0, 0, "missing") for year in range(1946, 2017)),
        (2017, 3, 1, 0, 2, 3, 0, "complete"),
        (2018, 1, 0, 0, 1, 0, 0, "partial"),
        (2019, 0, 0, 0, 0, 0, 0, "missing"),
        (2020, 2, 0, 0, 2, 1002, 1, "partial"),
        (2021, 1, 0, 1, 0, 0, 0, "missing"),
        *((year, 0, 0, 0, 0, 0, 0, "missing") for year in range(2022, 2025)),
        (2025, 0, 0, 0, 0, 0, 0, None),
    ],
    "find_games_by_franchise": [
        ("Auks", 1, 2017, "Regular Season", "Crows", "Auks", 7, 3, 0),
        ("Auks", 2, 2017, "Super Bowl", "Auks", "Crows", 20, 17, 1),
        ("Auks", 4, 2020, "Regular Season", "Auks", "Auks", 7, 3, 1),
        ("Auks", 5, 2020, "Regular Season", "Auks", "Bees", None, 3, 0),
        ("Auks", 6, 2020, "Super Bowl", "Crows", "Auks", 17, 20, 1),
        ("Auks", 7, 2020, "Regular Season", "Bees", "Auks", 17, 20, 1),
        ("Auks", 9, 2017, "Regular Season", "Auks", "Bees", 20, 17, 1),
        ("Auks", 10, 2017, "Regular Season", "Auks", "Bees", 20, 17, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "games": GAMES,
        "teams": teams("Auks", "Bees", "Crows", "Old Auks"),
        "seasons": seasons(2017, 2020),
        "team_aliases": aliases({"Old Auks": "Auks"}),
        "scoreboards": RESPONSES,
    }
    return write_tables(tmp_path_factory.mktemp("league"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, data_dir, name):
    assert values(discover_queries()[name](spark, data_dir)) == [
        pytest.approx(row) for row in EXPECTED[name]
    ]
