"""Query tests on a synthetic twelve-game league, with expected results derived by hand from each query's intent.

The data includes two duplicate games, a missing score, a team rename, a franchise playing itself and years without games.
"""

from itertools import product

import pytest

from gridledger.queries import discover_queries
from tests.rows import (
    POST,
    REGULAR,
    aliases,
    at,
    event,
    game,
    record,
    make_response,
    season_id,
    seasons,
    teams,
    values,
    write_tables,
)

OLD_AUKS, BEES, AUKS, CROWS, LITTLE_AUKS = range(1, 6)
RESULTS = [
    (OLD_AUKS, BEES, (20, 17), 2017, REGULAR, "Regular Season"),
    (OLD_AUKS, BEES, (20, 17), 2017, REGULAR, "Regular Season"),
    (BEES, AUKS, (17, 20), 2018, REGULAR, "Regular Season"),
    (AUKS, OLD_AUKS, (3, 7), 2020, REGULAR, "Regular Season"),
    (AUKS, CROWS, (None, -1), 2020, REGULAR, "Regular Season"),
    (CROWS, AUKS, (0, 0), 2020, POST, "Regular Season"),
    (AUKS, BEES, (20, 17), 2021, POST, "Wild Card Round"),
    (AUKS, BEES, (20, 17), 2021, POST, "Wild Card Round"),
    (CROWS, AUKS, (101, 3), 2021, REGULAR, "Super Bowl"),
    (BEES, CROWS, (7, 7), 2018, POST, "Divisional Round"),
    (BEES, LITTLE_AUKS, (7, 3), 2018, POST, "Pro Bowl"),
    (CROWS, BEES, (3, 7), 2017, POST, "Championship Round"),
]
# (lookup_id, request minute, home_score, away_score). The fixture duplicates the first lookup.
LOOKUPS = [
    (1, 0, 20, 17),
    (2, 5, 20, 17),
    (3, 59.9, 3, 101),
    (4, 60, 17, 20),
    (5, 61, 0, 0),
    (6, 200, 0, 1),
]


def lookups(*rows):
    return [
        {
            "lookup_id": lookup_id,
            "asked_at": at(minute),
            "home_score": home_score,
            "away_score": away_score,
        }
        for lookup_id, minute, home_score, away_score in rows
    ]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    championship_game = ("Auks", "9", "6", "Bees", "event:Conference Championship")
    tables = {
        "games": [
            game(
                game_id,
                home,
                away,
                score,
                season_id=season_id(year, season_type),
                round_name=round_name,
            )
            for game_id, (
                home,
                away,
                score,
                year,
                season_type,
                round_name,
            ) in enumerate(RESULTS, 1)
        ],
        "teams": teams("Old Auks", "Bees", "Auks", "Crows", "auks", "Dabs", "Old Dabs"),
        "team_aliases": aliases(
            {
                "Old Auks": "Auks",
                "Crows": "Ravens",
                "Ravens": "Bees",
                "Old Dabs": "Dabs",
            }
        ),
        "seasons": seasons(*range(2016, 2022)),
        "score_lookups": lookups(*LOOKUPS, LOOKUPS[0]),
        "scoreboards": [
            make_response(
                1,
                2009,
                event(2008, POST, 4),
                event(2008, POST, 5, away=None),
                event(2009, POST, 4),
            ),
            make_response(
                2,
                2008,
                event(2008, POST, 4, home_score=" 7"),
                event(2008, POST, 3, *championship_game),
            ),
            make_response(
                3,
                2010,
                event(2009, POST, 5),
                event(2009, POST, 5),
                event(2009, POST, None),
            ),
            make_response(
                4,
                2012,
                event("x"),
                event(1945),
                event(2009),
                event(2011),
                event(2012, "preseason"),
            ),
            make_response(5, 2011, event(2011, POST, 4), http_status=503),
        ],
        "bundle_games": [
            record(1, 1, "Old Auks", season_year=" 2017", home_score="020"),
            record(2, 1, season_year="2017"),
            record(
                3,
                2,
                season_year="+2017",
                week_number="01",
                round_type="Conference Championship",
            ),
            record(
                4,
                2,
                away="Crows",
                home_score=None,
                away_score="-1",
                game_date="2021-02-30",
            ),
            record(
                5,
                2,
                home_score="PPD",
                away_score="PPD",
                week_number="TBD",
                round_type=None,
            ),
            record(6, 3, season_year="2020.0"),
            record(7, 3, away=None),
            record(8, 3, week_number="Unknown Week", game_date="2020-1-5"),
        ],
        "bundle_teams": [{"bundle_id": 4, "team_name": None}] * 2,
        "bundle_seasons": [
            {"bundle_id": 4, "season_year": None, "season_type": "preseason"}
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("small_league"), tables)
    return lambda query_name: discover_queries()[query_name](spark, data_dir)


def test_lookups_are_deduplicated_but_count_duplicate_games(ask):
    assert values(ask("answer_score_lookups")) == [
        (1, 20, 17, 4, False),
        (2, 20, 17, 4, False),
        (3, 3, 101, 0, True),
        (4, 17, 20, 1, False),
        (5, 0, 0, 1, False),
        (6, 0, 1, 0, True),
    ]


def test_directory_resolves_one_alias_level_and_shows_first_stored_name(ask):
    assert values(ask("franchise_directory")) == [
        ("Auks", 1, 1, "Old Auks", ["Old Auks", "Auks"]),
        ("Bees", 2, 2, "Bees", ["Bees"]),
        ("Dabs", 5, 6, "Dabs", ["Dabs", "Old Dabs"]),
        ("Ravens", 3, 4, "Crows", ["Crows"]),
        ("auks", 4, 5, "auks", ["auks"]),
    ]


def test_playoff_drought_spans_year_without_games(ask):
    assert values(ask("franchise_playoff_record")) == [
        ("Auks", 3, 2, 2, 0, 0, 0, 2021, 3),
        ("Bees", 4, 1, 0, 0, 1, 0, 2021, 0),
        ("Ravens", 3, 1, 0, 0, 0, 1, 2021, 1),
        ("auks", 0, 0, 0, 0, 0, 0, None, 1),
    ]


def test_game_log_records_single_win_when_franchise_plays_itself(ask):
    game_log = values(ask("franchise_game_log"))
    assert len(game_log) == 23
    assert [row[1:] for row in game_log if row[0] == "Auks"] == [
        (1, 2017, "Regular Season", "Bees", True, 20, 17, 1, 1),
        (2, 2017, "Regular Season", "Bees", True, 20, 17, 1, 1),
        (3, 2018, "Regular Season", "Bees", False, 20, 17, 1, 1),
        (4, 2020, "Regular Season", "Auks", True, 3, 7, 1, 1 / 3),
        (5, 2020, "Regular Season", "Ravens", True, None, -1, 0, 1 / 3),
        (6, 2020, "Regular Season", "Ravens", False, 0, 0, 0, 1 / 3),
        (7, 2021, "Wild Card Round", "Bees", True, 20, 17, 1, 2 / 3),
        (8, 2021, "Wild Card Round", "Bees", True, 20, 17, 1, 2 / 3),
        (9, 2021, "Super Bowl", "Ravens", False, 3, 101, 0, 2 / 3),
    ]


def test_popular_scoreline_threshold_is_one_in_500_lookups(spark, make_tables):
    lookup_rows = [
        (i, 0, *((9, 6) if i < 4 else (6, 9) if i < 6 else (0, 0))) for i in range(2000)
    ]
    tables = make_tables(score_lookups=lookups(*lookup_rows, *[lookup_rows[5]] * 9))
    assert values(
        discover_queries()["approx_popular_lookups"](spark, tables.folder)
    ) == [(0, 0, 1994, 2000), (9, 6, 4, 2000)]


def test_top_scorelines_by_decade_break_ties_by_lower_score(ask):
    assert values(
        ask("top_scorelines_by_decade_and_round").filter(
            "round_name = 'Regular Season'"
        )
    ) == [
        (2010, "Regular Season", 1, 20, 17, 2, 2 / 3),
        (2010, "Regular Season", 2, 17, 20, 1, 1 / 3),
        (2020, "Regular Season", 1, 0, 0, 1, 1 / 2),
        (2020, "Regular Season", 2, 3, 7, 1, 1 / 2),
    ]


def test_cumulative_scoreline_count_carries_forward_through_empty_year(ask):
    assert values(ask("new_scorelines_per_season")) == [
        (2016, 0, 0, 0, 0, None),
        (2017, 3, 2, 2, 2, 2 / 3),
        (2018, 3, 3, 3, 5, 1),
        (2019, 0, 0, 0, 5, None),
        (2020, 2, 2, 1, 6, 1 / 2),
        (2021, 3, 2, 1, 7, 1 / 3),
    ]


def test_scoring_trend_subtotals_aggregate_over_games(ask):
    trends = {row[:2]: row[2:] for row in values(ask("scoring_trends"))}
    assert len(trends) == 8 + 4 + 6 + 1
    assert trends["2021", "Wild Card Round"] == (2, 2, 0, 0, 1, 37, 3)
    assert trends["2021", "All"] == (3, 3, 0, 0, 1, 178 / 3, 104 / 3)
    assert trends["All", "Regular Season"] == (5, 2, 2, 1, 2 / 5, 121 / 5, -1 / 5)
    assert trends["All", "All"] == (11, 6, 3, 2, 6 / 11, 333 / 11, 103 / 11)


def test_score_grid_merges_home_and_away_wins_and_extends_to_max_score(ask):
    grid = values(ask("winner_loser_score_grid"))
    assert len(grid) == 101 * 102 // 2 + 1 and (1, 0, 0, 0, None, None) in grid
    assert [cell for cell in grid if cell[2]] == [
        (0, 0, 1, 0, 2020, 2020),
        (7, 3, 3, 1, 2017, 2020),
        (7, 7, 1, 0, 2018, 2018),
        (20, 17, 5, 4, 2017, 2021),
        (101, 3, 1, 1, 2021, 2021),
    ]


def test_recent_matches_are_ranked_latest_first_and_use_stored_names(ask):
    assert values(ask("lookup_recent_matches")) == [
        (0, 0, 1, 6, 1, "2020: Crows 0 - 0 Auks"),
        (17, 20, 1, 3, 1, "2018: Bees 17 - 20 Auks"),
        (20, 17, 1, 8, 4, "2021: Auks 20 - 17 Bees"),
        (20, 17, 2, 7, 4, "2021: Auks 20 - 17 Bees"),
        (20, 17, 3, 2, 4, "2017: Old Auks 20 - 17 Bees"),
        (20, 17, 4, 1, 4, "2017: Old Auks 20 - 17 Bees"),
    ]


def test_scoreline_profile_uses_franchise_perspective(ask):
    assert values(ask("franchise_scoreline_profile")) == [
        ("Auks", 8, 4, 20, 17, 5, 4),
        ("Bees", 8, 3, 17, 20, 5, 5),
        ("Ravens", 4, 4, 0, 0, 1, 4),
        ("auks", 1, 1, 3, 7, 1, 1),
    ]


def test_name_eras_report_each_franchise_name_separately(ask):
    assert values(ask("franchise_name_eras")) == [
        (1, "Old Auks", "Auks", 2017, 2020, 3, 3, 1),
        (3, "Auks", "Auks", 2018, 2021, 7, 3, 3 / 7),
        (6, "Dabs", "Dabs", None, None, 0, 0, None),
        (7, "Old Dabs", "Dabs", None, None, 0, 0, None),
    ]


def test_audit_lists_all_findings_per_game(ask):
    assert values(ask("stored_game_audit")) == [
        (4, "plays_itself", 2020),
        (5, "missing_score", 2020),
        (5, "negative_score", 2020),
        (6, "regular_round_in_post_season", 2020),
        (6, "scoreless", 2020),
        (9, "playoff_round_in_regular_season", 2021),
    ]


def test_label_conflicts_cover_headlines_unknown_weeks_and_swapped_bowls(ask):
    assert values(ask("playoff_label_conflicts")) == [
        (2008, "Conference Championship", "Championship Round", 1),
        (2008, "dropped", "Pro Bowl", 1),
        (2009, "Regular Season", "dropped", 1),
        (2009, "Super Bowl", "Pro Bowl", 2),
        (2009, "dropped", "Super Bowl", 1),
    ]


def test_playoff_results_swap_super_bowl_and_pro_bowl_from_2009(ask):
    rounds = values(ask("playoff_results_by_round"))
    assert [row[:2] for row in rounds] == list(
        product([2008, 2009, 2010, 2012], range(1, 6))
    )
    assert [row for row in rounds if row[3] != []] == [
        (2008, 3, "Championship Round", ["Auks 9 - 6 Bees"]),
        (2008, 4, "Super Bowl", ["Auks  7 - 17 Bees", "Auks 20 - 17 Bees"]),
        (2008, 5, "Pro Bowl", ["Auks 20 - 17 None"]),
        (2009, 4, "Super Bowl", ["Auks 20 - 17 Bees"] * 2),
        (2009, 5, "Pro Bowl", ["Auks 20 - 17 Bees"]),
    ]


def test_dropped_event_reports_first_matching_reason(ask):
    assert values(ask("feed_drop_reasons")) == [
        (1, 1, 2008, "pro_bowl"),
        (1, 2, 2009, "pro_bowl"),
        (4, 0, None, "no_season"),
        (4, 1, 1945, "year_out_of_range"),
        (4, 2, 2009, "outside_window"),
        (4, 3, 2011, "season_not_landed"),
        (4, 4, 2012, "season_type"),
    ]


def test_new_games_compare_parsed_numbers_and_unaliased_names(ask):
    assert values(ask("new_games_in_bundles")) == [
        (2, 2017, REGULAR, 1, "Auks", "Bees", 20, 17, 2),
        (8, 2020, REGULAR, None, "Auks", "Bees", 20, 17, 1),
    ]


def test_bundle_row_is_counted_once_per_violated_rule(ask):
    assert values(ask("bundle_violations")) == [
        (2, "bad_date", 1, 4),
        (2, "bad_round", 2, 3),
        (2, "bad_score", 1, 5),
        (2, "bad_week", 1, 5),
        (3, "bad_year", 1, 6),
        (4, "bad_listed_type", 1, None),
        (4, "bad_listed_year", 1, None),
        (4, "null_listed_name", 2, None),
    ]


def test_lookup_traffic_is_counted_by_clock_hour(ask):
    hour_offset_expr = f"(unix_seconds(hour_start) - {int(at().timestamp())}) DIV 3600"
    actual = values(
        ask("stream_lookup_traffic"),
        hour_offset_expr,
        "lookups",
        "scorelines",
        "never_happened",
    )
    assert actual == [(0, 3, 2, 1), (1, 2, 2, 0), (3, 1, 1, 1)]
