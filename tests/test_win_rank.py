"""Tests for PageRank on a skewed win graph, where one hub franchise plays every other franchise."""

import numpy as np
import pytest

from gridledger.queries import ratings
from tests.plans import spy_on_parquet_writes, initial_plan
from tests.rows import game, teams, values


def test_skewed_graph_is_ranked_without_broadcasting_scores_or_edges(
    spark, make_tables, monkeypatch
):
    num_teams = 200
    edges = [(0, team) for team in range(1, num_teams)] + [
        (team, 0) for team in range(1, num_teams, 2)
    ]
    edges += [
        (team * factor % num_teams, team)
        for team in range(1, num_teams)
        for factor in (7, 11, 13)
    ]
    edges = [
        (winner, loser)
        for winner, loser in edges
        if winner != loser and loser % 100 != 99
    ]
    games = [
        game(game_id, winner + 1, loser + 1)
        for game_id, (winner, loser) in enumerate(edges)
    ]
    tables = make_tables(
        games=games, teams=teams(*(f"Club {team:04d}" for team in range(num_teams)))
    )
    plans = []
    spy_on_parquet_writes(
        monkeypatch,
        lambda df: "previous" in df.columns and plans.append(initial_plan(df)),
    )
    scores = [
        score
        for _, score in values(
            ratings.win_graph_rank(spark, tables.folder), "franchise", "score"
        )
    ]

    winners, losers = np.array(edges).T
    losses = np.bincount(losers, minlength=num_teams)
    expected = np.ones(num_teams)
    for _ in range(300):
        contributions = np.bincount(
            winners, expected[losers] / losses[losers], num_teams
        )
        expected = 0.15 + 0.85 * (
            contributions + expected[losses == 0].sum() / num_teams
        )
    assert scores == pytest.approx(list(expected), rel=0.01)
    assert plans and "Broadcast" not in "".join(plans)
