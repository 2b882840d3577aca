"""Tests for streaks that span Arrow batch and partition boundaries in the sorted games."""

import random
from itertools import groupby

import pytest

from gridledger.operators.competition import compute_streaks
from gridledger.operators.enrich import franchise_games
from tests.plans import initial_plan
from tests.rows import game, seasons, teams, values


def reference_streaks(games: list[dict], team_id: int) -> tuple:
    outcomes = []
    for row in sorted(games, key=lambda row: (row["week_number"], row["game_id"])):
        if team_id in (row["home_team_id"], row["away_team_id"]):
            margin = (row["home_score"] - row["away_score"]) * (
                1 if row["home_team_id"] == team_id else -1
            )
            outcomes.append(
                ("W" if margin > 0 else "L" if margin < 0 else "T", row["game_id"])
            )
    runs = [
        (outcome, [game_id for _, game_id in run])
        for outcome, run in groupby(outcomes, lambda item: item[0])
    ]
    wins, losses = (
        max((ids for outcome, ids in runs if outcome == target), key=len, default=[])
        for target in "WL"
    )
    return (
        len(wins),
        *((wins[0], wins[-1]) if wins else (None, None)),
        len(losses),
        runs[-1][0],
        len(runs[-1][1]),
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_streaks_match_reference_and_partitions_scale_with_game_count(
    make_tables, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(batch_rows)
    scores = [(7, 3)] * 6 + [(3, 7), (3, 3)]
    games = [
        game(
            game_id,
            *sorted(rng.sample(range(1, 5), 2)),
            rng.choice(scores),
            week_number=rng.randint(1, 9),
        )
        for game_id in range(400)
    ]
    games += [game(game_id, 5, 6) for game_id in range(400, 500)]
    tables = make_tables(games=games, teams=teams(*"ABCDEF"), seasons=seasons(2020))
    streaks_df = compute_streaks(
        franchise_games(tables.star(), tables.aliases()), sides_per_task=60
    )
    assert values(streaks_df) == [
        (name, *reference_streaks(games, team_id))
        for team_id, name in enumerate("ABCDEF", 1)
    ]
    assert (
        f", {max(17, tables.spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in initial_plan(streaks_df)
    )
