"""Check the searches that avoid all-pairs comparison against brute-force implementations."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from gridledger.models.renames import (
    MIN_OPPONENT_OVERLAP,
    MIN_SHARED_OPPONENTS,
    find_overlapping_schedules,
)
from gridledger.operators.enrich import map_teams_to_franchises
from gridledger.operators.spellings import find_single_edit_pairs
from gridledger.queries import quality, scorelines
from gridledger.sources.tables import Tables
from tests.rows import game, teams, values


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first.lower(), second.lower()), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_single_edit_pairs_match_brute_force(make_tables):
    short_names = [
        "".join(chars)
        for length in range(4)
        for chars in product("aAb\U0001f3c8", repeat=length)
    ]
    long_name = "the very long name " * 20
    edited_names = [
        long_name[:pos] + "x" + long_name[pos + skip :]
        for pos in (0, 1, 189, 190, 191, 379)
        for skip in (0, 1)
    ]
    names = [*short_names, long_name, long_name + "x", *edited_names]
    expected = [
        (id_a, id_b, a, b)
        for (id_a, a), (id_b, b) in combinations(enumerate(names, 1), 2)
        if is_one_edit_apart(a, b)
    ]
    assert (
        values(find_single_edit_pairs(make_tables(teams=teams(*names)).read("teams")))
        == expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "unruly_dir"])
def test_name_variants_are_grouped_by_normalized_name(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    groups = defaultdict(list)
    for team in values(
        map_teams_to_franchises(tables.read("teams"), tables.read("team_aliases"))
    ):
        normalized = unicodedata.normalize("NFKD", team[1]).lower()
        groups[
            "".join(char for char in normalized if char.isalpha() or char.isdecimal())
        ].append(team)
    assert values(quality.team_name_variants(spark, tables.folder)) == sorted(
        (
            team_id,
            name,
            key,
            group[0][0],
            len(group),
            franchise,
            len({team[2] for team in group}) > 1,
        )
        for key, group in groups.items()
        for team_id, name, franchise in group
        if key and len(group) > 1
    )


@pytest.mark.parametrize("games, spread", [(1, 5), (12, 9), (40, 33), (300, 64)])
def test_nearest_scorelines_match_brute_force(spark, make_tables, games, spread):
    rng = random.Random(games)
    scores = [(rng.randint(-1, spread), rng.randint(-1, spread)) for _ in range(games)]
    seen_counts = Counter(scores + scores[::3])
    lookups = list(product([*range(spread + 4), 2**31 - 1], repeat=2))
    tables = make_tables(
        games=[
            game(game_id, score=score)
            for game_id, score in enumerate(seen_counts.elements())
        ],
        score_lookups=[
            {"lookup_id": n, "home_score": h, "away_score": a}
            for n, (h, a) in enumerate(lookups)
        ],
    )
    expected = []
    for home, away in sorted(set(lookups) - set(seen_counts)):
        distance, _, nearest = min(
            (abs(home - h) + abs(away - a), -count, (h, a))
            for (h, a), count in seen_counts.items()
        )
        expected.append((home, away, 1, *nearest, distance, seen_counts[nearest]))
    assert values(scorelines.nearest_seen_scorelines(spark, tables.folder)) == expected


def test_nearest_scoreline_is_null_without_scored_games(spark, make_tables):
    lookups = [{"lookup_id": 1, "home_score": 3, "away_score": 0}]
    tables = make_tables(games=[game(1, score=(3, None))], score_lookups=lookups)
    assert values(scorelines.nearest_seen_scorelines(spark, tables.folder)) == [
        (3, 0, 1, None, None, None, None)
    ]


def test_overlapping_schedules_match_brute_force(spark):
    rng = random.Random(0)
    old_schedules, new_schedules = (
        [
            {"everyone's", *rng.sample("abcdefghijklmn", rng.randint(0, 13))}
            for _ in range(40)
        ]
        for _ in "on"
    )
    last_season_df, first_season_df = (
        spark.createDataFrame(
            [
                (team_id, 2020, opponent)
                for team_id, opponents in enumerate(schedules)
                for opponent in opponents
            ],
            "team_id bigint, year int, opponent string",
        )
        for schedules in (old_schedules, new_schedules)
    )
    assert values(find_overlapping_schedules(last_season_df, first_season_df)) == [
        (old_id, new_id, len(a & b), len(a | b))
        for (old_id, a), (new_id, b) in product(
            enumerate(old_schedules), enumerate(new_schedules)
        )
        if len(a & b) >= max(MIN_SHARED_OPPONENTS, MIN_OPPONENT_OVERLAP * len(a | b))
    ]
