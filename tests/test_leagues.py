"""Test inference of leagues and playoff brackets from game results."""

import random
from collections import Counter
from itertools import combinations

from gridledger.domain import PLAYOFF_ROUNDS, TEAM_ID_COLUMNS
from gridledger.operators.enrich import with_season
from gridledger.queries import franchises, ratings
from gridledger.sources.tables import Tables
from tests.rows import POST, REGULAR, aliases, game, season_id, seasons, teams, values


def make_playoff_game(
    game_id, round_no, home, away, score=(20, 17), year=2020, kind=POST
):
    return game(
        game_id,
        home,
        away,
        score,
        season_id=season_id(year, kind),
        round_name=PLAYOFF_ROUNDS[round_no - 1],
    )


def modularity(community_by_team, games):
    community_degrees = Counter(
        community_by_team[team] for pair in games for team in pair
    )
    internal_edges = sum(
        community_by_team[home] == community_by_team[away] for home, away in games
    )
    return internal_edges / len(games) - sum(
        (degree / 2 / len(games)) ** 2 for degree in community_degrees.values()
    )


def test_playoff_brackets_match_hand_computed_results(spark, make_tables):
    tables = make_tables(
        teams=teams("A", "B", "C", "D", "E", "F", "Old A"),
        team_aliases=aliases({"Old A": "A"}),
        seasons=seasons(2019, 2020),
        games=[
            # A wins four rounds, the first under its old name. That game was loaded twice.
            make_playoff_game(9, 1, 7, 2),
            make_playoff_game(19, 1, 7, 2),
            make_playoff_game(8, 2, 3, 1, (0, 3)),
            make_playoff_game(7, 3, 1, 4),
            make_playoff_game(6, 4, 1, 5),
            # E skips two rounds. A has a second divisional game, against D, which loses but plays in the next round.
            make_playoff_game(10, 1, 5, 6),
            make_playoff_game(11, 2, 1, 4),
            # In 2019, B's bracket is incomplete: its later games are tied, missing a score or in the regular season.
            make_playoff_game(1, 1, 2, 3, year=2019),
            make_playoff_game(2, 2, 2, 4, (7, 7), year=2019),
            make_playoff_game(3, 3, 2, 5, (7, None), year=2019),
            make_playoff_game(4, 4, 2, 6, year=2019, kind=REGULAR),
            make_playoff_game(5, 4, 1, 7, year=2019),
        ],
    )
    assert values(franchises.playoff_brackets(spark, tables.folder)) == [
        (1, 2019, 1, "B", "C", None, 1, 1, None, False),
        (6, 2020, 4, "A", "E", None, 6, 6, "A", False),
        (7, 2020, 3, "A", "D", 6, 6, 6, "A", False),
        (8, 2020, 2, "A", "C", 7, 6, 6, "A", False),
        (9, 2020, 1, "A", "B", 8, 6, 6, "A", False),
        (10, 2020, 1, "E", "F", 6, 6, 6, "A", False),
        (11, 2020, 2, "A", "D", 7, 6, 6, "A", True),
    ]


def test_infers_synthetic_leagues_despite_interleague_games_and_hub_team(
    spark, make_tables
):
    rng, hub_team = random.Random(4), 1000
    leagues = [
        range(first_id, first_id + rng.randint(6, 12)) for first_id in range(1, 900, 15)
    ]
    # Teams in the same division (same ID parity) play each other three times as often as teams in different divisions.
    intraleague_pairs = [
        (a, b)
        for league in leagues
        for a, b in combinations(league, 2)
        for _ in range(2 if (a + b) % 2 else 6)
    ]
    members = [team for league in leagues for team in league]
    interleague_pairs = [
        (rng.choice(league), rng.choice(next_league))
        for league, next_league in zip(leagues, leagues[1:])
        for _ in range(3)
    ]
    regular_pairs = [
        *intraleague_pairs,
        *interleague_pairs,
        *((hub_team, team) for team in members * 8),
        (hub_team + 1, hub_team + 1),
    ]
    games = [game(game_id, *pair) for game_id, pair in enumerate(regular_pairs)]
    games += [make_playoff_game(-i, 1, 1, 16) for i in range(1, 200)]
    inferred_df = ratings.infer_leagues(
        spark, make_tables(games=games, seasons=seasons(2020)).folder
    )
    assert values(inferred_df, "team_id", "league_id")[:-1] == [
        (team, league[0]) for league in leagues for team in league
    ]


def test_inferred_leagues_agree_with_held_out_playoff_games(spark, medium_dir):
    star = Tables(spark, medium_dir).star()
    games = with_season(star.games.filter("home_team_id <> away_team_id"), star.seasons)
    regular_pairs, playoff_pairs = (
        values(games.filter(games.season_type == kind), *TEAM_ID_COLUMNS)
        for kind in (REGULAR, POST)
    )
    actual = values(ratings.infer_leagues(spark, medium_dir))
    league_by_team = {team: league for team, _, league, _, _ in actual}

    game_counts = Counter(team for pair in regular_pairs for team in pair)
    intraleague_counts = Counter(
        team
        for pair in regular_pairs
        if league_by_team[pair[0]] == league_by_team[pair[1]]
        for team in pair
    )
    members = {
        team: [
            other
            for other in league_by_team
            if league_by_team[other] == league_by_team[team]
        ]
        for team in game_counts
    }
    assert actual == [
        (
            team,
            game_counts[team],
            min(members[team]),
            len(members[team]),
            intraleague_counts[team],
        )
        for team in sorted(game_counts)
    ]

    playoff_pairs = [
        pair for pair in playoff_pairs if set(pair) <= league_by_team.keys()
    ]
    playoff_components = {team: frozenset([team]) for team in league_by_team}
    for home, away in playoff_pairs:
        merged = playoff_components[home] | playoff_components[away]
        playoff_components |= dict.fromkeys(merged, merged)
    assert modularity(league_by_team, regular_pairs) >= modularity(
        playoff_components, regular_pairs
    )
    assert sum(
        league_by_team[home] == league_by_team[away] for home, away in playoff_pairs
    ) >= 0.95 * len(playoff_pairs)
