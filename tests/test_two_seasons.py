"""End-to-end tests from feed to dashboards on two small synthetic seasons, with hand-computed expected results.

The events span the swap in Super Bowl and Pro Bowl order and cover every round classification rule.
"""

import json
from pathlib import Path

import pytest

from gridledger.operators import franchises, scorelines
from gridledger.operators.extract import get_game_records
from gridledger.operators.feed import flatten_feed
from gridledger.plans import load, maintenance
from gridledger.plans.rebuild import rebuild_store
from gridledger.plans.reports import write_season_reports
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables, default_aliases
from tests.rows import POST, REGULAR, event, make_response, values, write_tables

YEARS = [2008, 2009]
OAKLAND = "Oakland Raiders"
VEGAS = "Las Vegas Raiders"
CONFERENCE_ROUND = "Conference Championship"

# (calendar year, event, expected round). The round is None for events dropped during extraction.
EVENTS = [
    (2008, event(2008, "preseason", 1, "Alpha", 3, 0, "Gamma"), None),
    (2008, event(2008, REGULAR, 1, OAKLAND, 20, 17, "Alpha"), "Regular Season"),
    (2008, event(2008, REGULAR, 10, "Alpha", 17, 20, OAKLAND), "Regular Season"),
    (2008, event(2008, REGULAR, 2, OAKLAND, 10, 10, "Beta"), "Regular Season"),
    (2008, event(2008, REGULAR, None, "Alpha", 20, 17, "Beta"), "Regular Season"),
    (2009, event(2008, POST, 1, OAKLAND, 24, 21, "Beta"), "Wild Card Round"),
    (2009, event(2008, POST, 2, "Alpha", 7, 14, OAKLAND), "Divisional Round"),
    (
        2009,
        event(2008, POST, 3, OAKLAND, 20, 17, "Washington", "event:East Championship"),
        "Championship Round",
    ),
    (2009, event(2008, POST, 4, "Washington Redskins", 23, 27, OAKLAND), "Super Bowl"),
    (2009, event(2008, POST, 5, "East", 21, 30, "West"), None),
    (
        2009,
        event(
            2009,
            REGULAR,
            1,
            "St. Louis Rams",
            0,
            0,
            "St Louis Rams",
            "other:Super Bowl",
        ),
        "Regular Season",
    ),
    (2009, event(2009, REGULAR, 1, VEGAS, 24, 21, "Alpha", "event"), "Regular Season"),
    (2009, event(2009, REGULAR, 2, "Beta", 7, 14, VEGAS), "Regular Season"),
    (2009, event(2009, REGULAR, 3, VEGAS, None, None, "Beta"), "Regular Season"),
    (
        2009,
        event(
            2009,
            REGULAR,
            4,
            "Alpha",
            31,
            28,
            "Beta",
            f"event:{CONFERENCE_ROUND} or SUPER BOWL",
        ),
        "Super Bowl",
    ),
    (
        2009,
        event(2009, REGULAR, 5, "Washington", 6, 9, "Washington Redskins"),
        "Regular Season",
    ),
    (
        2010,
        event(
            2009,
            POST,
            3,
            VEGAS,
            30,
            17,
            "Alpha",
            "event:Super Bowl road",
            f"event:{CONFERENCE_ROUND}",
        ),
        CONFERENCE_ROUND,
    ),
    (2010, event(2009, POST, 4, "East", 41, 34, "West", "event:Super Bowl week"), None),
    (
        2010,
        event(
            2009, POST, 5, VEGAS, 17, 31, "Beta", f"event:{CONFERENCE_ROUND} winners"
        ),
        "Super Bowl",
    ),
    (2010, event(2009, POST, None, "Alpha", 13, 3, "Beta"), "Regular Season"),
    (2010, event(2009, POST, 6, "Beta", 13, 3, "Alpha"), "Regular Season"),
    (2010, event(2010, REGULAR, 1, "Alpha", 9, 0, "Gamma"), None),
    (2010, event(2008, REGULAR, 1, "Alpha", 2, 0, "Gamma"), None),
]


@pytest.fixture(scope="module")
def scoreboards(spark, tmp_path_factory):
    responses = [
        make_response(payload_id, year, feed_event)
        for payload_id, (year, feed_event, _) in enumerate(EVENTS)
    ]
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("feed"), {"scoreboards": responses})
    ).read("scoreboards")


@pytest.fixture(scope="module")
def folder(scoreboards, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("league")
    rebuild_store(scoreboards, f"{folder}/bundle", f"{folder}/store", YEARS)
    return folder


@pytest.fixture
def star(spark, folder):
    return Store(spark, f"{folder}/store").star()


def test_round_classification(scoreboards):
    expected = [
        (payload_id, round_name)
        for payload_id, (_, _, round_name) in enumerate(EVENTS)
        if round_name
    ]
    assert (
        values(
            get_game_records(flatten_feed(scoreboards), YEARS),
            "payload_id",
            "round_type",
        )
        == expected
    )


def test_dropped_events_do_not_create_teams_or_seasons(star):
    assert (star.games.count(), star.teams.count(), star.seasons.count()) == (18, 8, 4)
    assert not {"East", "West", "Gamma"} & set(values(star.teams, "team_name"))


def test_lookup_respects_score_order_and_shows_stored_names(star):
    assert [
        line
        for _, line in values(scorelines.find_games(star, 20, 17), "game_id", "line")
    ] == [
        "2008: Oakland Raiders 20 - 17 Alpha",
        "2008: Alpha 20 - 17 Beta",
        "2008: Oakland Raiders 20 - 17 Washington",
    ]
    assert values(scorelines.find_games(star, 17, 20), "line") == [
        "2008: Alpha 17 - 20 Oakland Raiders"
    ]
    assert scorelines.find_games(star, 21, 30).isEmpty()


def test_lookup_rejects_negative_scores(star):
    with pytest.raises(ValueError, match="negative"):
        scorelines.find_games(star, 3, -1)


def test_top_five_scorelines(star):
    assert values(scorelines.top_scorelines(star.games), "place", "line") == [
        (1, "20 - 17: 3 occurrences"),
        (2, "7 - 14: 2 occurrences"),
        (3, "13 - 3: 2 occurrences"),
        (4, "24 - 21: 2 occurrences"),
        (5, "0 - 0: 1 occurrences"),
    ]


def test_franchise_summary(spark, star):
    expected = [
        ("Alpha", 9, 3, 2008, 1, 1, "2009", 1, "2009"),
        ("Beta", 9, 2, 2009, 1, 2, "2009, 2009", 1, "2009"),
        (VEGAS, 12, 9, 2008, 2, 2, "2008, 2009", 1, "2008"),
        ("Los Angeles Rams", 1, 0, 2009, 0, 0, "", 0, ""),
        ("St. Louis Rams", 1, 0, 2009, 0, 0, "", 0, ""),
        ("Washington Commanders", 3, 1, 2009, 1, 1, "2008", 0, ""),
    ]
    assert values(franchises.summary(star, default_aliases(spark))) == expected
    assert (
        values(
            franchises.summary(star, default_aliases(spark), "Washington Commanders")
        )
        == expected[-1:]
    )
    assert values(franchises.summary(star, default_aliases(spark), "Nobody's")) == []


def test_season_series_spans_a_rename(spark, star):
    assert values(franchises.season_series(star, default_aliases(spark), VEGAS)) == [
        (VEGAS, 2008, 7, 6, 6 / 7, 2),
        (VEGAS, 2009, 5, 3, 3 / 5, 2),
    ]


def test_bundle_load_rejects_feed_championship_label(spark, folder, tmp_path):
    load.load_bundle_folder(spark, f"{folder}/bundle", str(tmp_path))
    assert values(load.build_load_report(spark, str(tmp_path)), "status", "faults") == [
        ("rolled_back", ["bad_round"])
    ]
    assert all(
        table.isEmpty() for table in vars(Store(spark, str(tmp_path)).star()).values()
    )


def test_team_deletion_cascades_to_games(spark, folder, star, tmp_path):
    store = Store.copy_of(Tables(spark, f"{folder}/store"), str(tmp_path))
    removals_df = star.teams.filter("team_name = 'Beta'").selectExpr(
        "team_id", "bigint(NULL) AS season_id"
    )
    maintenance.remove_teams_and_seasons(removals_df, store.root)
    assert (store.read("games").count(), store.newest().read("games").count()) == (
        18,
        9,
    )


@pytest.mark.parametrize(
    "era_aware, super_bowl",
    [(False, "East 41 - 34 West"), (True, f"{VEGAS} 17 - 31 Beta")],
)
def test_report_documents(scoreboards, tmp_path, era_aware, super_bowl):
    write_season_reports(
        scoreboards, str(tmp_path), [2007, *YEARS], era_aware=era_aware
    )
    report_2008, report_2009 = (
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("*/*.json"))
    )
    assert list(report_2008) == ["Regular Season", "Playoffs"]
    assert list(report_2008["Regular Season"]) == ["1", "2", "10", "Unknown Week"]
    assert report_2008["Playoffs"]["Pro Bowl"] == ["East 21 - 30 West"]
    assert report_2009["Regular Season"]["1"] == [
        "St. Louis Rams 0 - 0 St Louis Rams",
        f"{VEGAS} 24 - 21 Alpha",
    ]
    assert report_2009["Regular Season"]["3"] == [f"{VEGAS} None - None Beta"]
    assert list(report_2009["Playoffs"].items())[:4] == [
        ("Wild Card Round", []),
        ("Divisional Round", []),
        ("Championship Round", [f"{VEGAS} 30 - 17 Alpha"]),
        ("Super Bowl", [super_bowl]),
    ]
