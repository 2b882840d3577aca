"""Tests for adjusted ratings, covering seasons that fit in a single task and seasons that do not."""

import pytest

from gridledger.graphs.margins import adjusted_ratings
from tests.plans import spy_on_parquet_writes
from tests.rows import game, seasons, teams, values


@pytest.fixture
def tables(make_tables):
    """Build tables with eight matchups in 2020, one of them repeated many times, and two in 2021."""
    chain_games = [game(i, i, i + 1, (7 * i, 10)) for i in range(1, 9)]
    rematches = [game(game_id, 2, 1, (30, 3)) for game_id in range(10, 30)]
    games_2021 = [game(40, 1, 2, year=2021), game(41, 3, 2, (0, 9), year=2021)]
    return make_tables(
        games=chain_games + rematches + games_2021,
        teams=teams(*"ABCDEFGHI"),
        seasons=seasons(2020, 2021),
    )


def test_extra_iterations_do_not_add_parquet_writes(tables, monkeypatch):
    writes = []
    spy_on_parquet_writes(monkeypatch, writes.append)
    adjusted_ratings(tables.star(), tables.aliases(), tolerance=0.1)
    baseline_write_count = len(writes)
    adjusted_ratings(tables.star(), tables.aliases(), tolerance=1e-8)
    assert len(writes) == 2 * baseline_write_count


def test_distributed_ratings_match_single_task_ratings(tables):
    single_task_ratings = values(adjusted_ratings(tables.star(), tables.aliases()))
    assert len(single_task_ratings) == 12
    assert values(
        adjusted_ratings(tables.star(), tables.aliases(), pairings_per_task=2)
    ) == [
        (*fields, pytest.approx(rating, rel=1e-10))
        for *fields, rating in single_task_ratings
    ]
