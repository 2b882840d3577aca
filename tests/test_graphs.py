"""Test the iterative graph jobs against reference solutions and on worst-case graph topologies."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridledger.graphs.elo import elo_ratings
from gridledger.operators.enrich import franchise_games
from gridledger.operators.sides import get_contested_sides
from gridledger.queries import quality, ratings
from gridledger.sources.tables import Tables
from tests.rows import aliases, game, seasons, teams, values


@pytest.fixture(params=["small_dir", "unruly_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sides_by_year(tables: Tables) -> dict[int, list[tuple[str, str, int]]]:
    sides = get_contested_sides(
        franchise_games(tables.star(), tables.read("team_aliases"))
    )
    by_year = defaultdict(list)
    for year, *side in values(sides, "season_year", "franchise", "opponent", "margin"):
        by_year[year].append(side)
    return by_year


def reference_elo(tables: Tables) -> list[tuple]:
    elo, rows = defaultdict(lambda: 1500.0), []
    for year, sides in sides_by_year(tables).items():
        residuals_by_team = defaultdict(list)
        for team, opponent, margin in sides:
            residuals_by_team[team].append(
                (np.sign(margin) + 1) / 2
                - 1 / (1 + 10 ** ((elo[opponent] - elo[team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            new_elo = elo[team] + 320 * sum(residuals) / max(16, len(residuals))
            rows.append(
                (
                    year,
                    team,
                    len(residuals),
                    pytest.approx(elo[team], rel=1e-11),
                    pytest.approx(new_elo, rel=1e-11),
                )
            )
            elo[team] = new_elo
    return rows


def test_elo_matches_reference_implementation(spark, data_dir):
    assert values(ratings.elo_ratings(spark, data_dir)) == reference_elo(
        Tables(spark, data_dir)
    )


def test_elo_matches_reference_when_high_degree_franchises_are_split(spark, unruly_dir):
    tables = Tables(spark, unruly_dir)
    assert values(
        elo_ratings(tables.star(), tables.read("team_aliases"), opponents_per_lane=2)
    ) == reference_elo(tables)


def test_win_graph_rank_matches_exact_pagerank(spark, data_dir):
    yearly_sides = sides_by_year(Tables(spark, data_dir)).values()
    results = [
        (team, opponent)
        for sides in yearly_sides
        for team, opponent, margin in sides
        if margin > 0
    ]
    wins, losses = (Counter(side) for side in zip(*results))
    names = sorted(wins | losses)
    transition_matrix = np.array(
        [[0 if losses[name] else 1 / len(names) for name in names]] * len(names),
        dtype=float,
    )
    for winner, loser in results:
        transition_matrix[names.index(winner), names.index(loser)] += 1 / losses[loser]
    exact_scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix, np.full(len(names), 0.15)
    )
    assert values(ratings.win_graph_rank(spark, data_dir)) == [
        (name, wins[name], losses[name], pytest.approx(score, rel=0.01))
        for name, score in zip(names, exact_scores)
    ]


def test_schedule_adjusted_ratings_match_exact_solution(spark, data_dir):
    expected = []
    for year, sides in sides_by_year(Tables(spark, data_dir)).items():
        names = sorted({team for team, _, _ in sides})
        matchup_counts, margins = np.zeros((len(names), len(names))), np.zeros(
            len(names)
        )
        for team, opponent, margin in sides:
            matchup_counts[names.index(team), names.index(opponent)] += 1
            margins[names.index(team)] += margin
        game_counts = matchup_counts.sum(axis=1)
        exact_ratings = 100 + np.linalg.solve(
            np.diag(game_counts + 4) - matchup_counts, margins
        )
        expected += [
            (
                year,
                name,
                count,
                pytest.approx(margin / count),
                pytest.approx(rating, rel=0.001),
            )
            for name, count, margin, rating in zip(
                names, game_counts, margins, exact_ratings
            )
        ]
    assert values(ratings.schedule_adjusted_ratings(spark, data_dir)) == expected


def test_connected_components_on_long_paths(spark, make_tables):
    team_ids = random.Random(0).sample(range(1, 2002), 2001)
    paths = [team_ids[:1500], team_ids[1500:2000], team_ids[2000:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (team_ids[-1], team_ids[-1])
    ]
    games = [game(game_id, *edge) for game_id, edge in enumerate(edges)]
    tables = make_tables(games=games, teams=teams(*map(str, team_ids)))
    expected = sorted((team, min(path), len(path)) for path in paths for team in path)
    assert values(ratings.schedule_components(spark, tables.folder)) == expected


def test_win_chain_distances_on_long_chain(spark, make_tables):
    names = [f"Club {i:02d}" for i in range(42)]
    games = [game(i, i, i + 1) for i in range(1, 41)] + [game(99, 41, 42, score=(3, 3))]
    tables = make_tables(games=games, teams=teams(*names), seasons=seasons(2020))
    assert values(ratings.win_chain_distances(spark, tables.folder)) == [
        (2020, name, "Club 00", distance)
        for name, distance in zip(names, [*range(41), None])
    ]


def test_resolves_long_alias_chains_and_detects_cycles(spark, make_tables):
    renames = {
        f"{prefix}{step}": f"{prefix}{step + 1}"
        for prefix in "ab"
        for step in range(300)
    } | {"b300": "b293"}
    tables = make_tables(
        teams=teams("a0", "a44", "a300", "b0", "b300"), team_aliases=aliases(renames)
    )
    assert values(quality.resolve_alias_chains(spark, tables.folder)) == [
        (1, "a0", "a300", 300, False),
        (2, "a44", "a300", 256, False),
        (3, "a300", "a300", 0, False),
        (4, "b0", None, None, True),
        (5, "b300", None, None, True),
    ]
