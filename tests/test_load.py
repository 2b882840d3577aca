from itertools import islice

import pytest

from gridledger.operators.constraints import verify_store
from gridledger.operators.enrich import enriched_games
from gridledger.plans import load
from gridledger.queries import discover_queries
from gridledger.queries.sql import GENERATED_ID_COLUMNS, load_statements
from gridledger.sources.store import Store
from tests.comparing import assert_matches_sql
from tests.rows import POST, REGULAR, game, record, seasons, teams, values


@pytest.fixture
def tables(make_tables):
    return make_tables(
        games=[game(50)],
        teams=teams("Auks", "Bees"),
        seasons=seasons(2020),
        bundle_games=[
            record(9, bundle_id=1, home="Newts", season_year=" 2025"),
            record(8, bundle_id=1),
            record(7, bundle_id=2, home="Owls", home_score="PPD"),
            record(6, bundle_id=2),
            record(5, bundle_id=3, home="Newts", home_score="PPD"),
            record(4, bundle_id=3, home="Pikes"),
        ],
        bundle_teams=[
            {"bundle_id": bundle_id, "team_name": name}
            for bundle_id, name in [
                (1, "Newts"),
                (1, "Newts"),
                (2, "Owls"),
                (3, "Pikes"),
                (3, "Auks"),
                (4, None),
            ]
        ],
        bundle_seasons=[
            {"bundle_id": bundle_id, "season_year": year, "season_type": season_type}
            for bundle_id, year, season_type in [
                (1, "2025", REGULAR),
                (1, "02025", REGULAR),
                (2, "2026", POST),
                (4, "x", POST),
            ]
        ],
    )


@pytest.fixture
def store(tables, tmp_path):
    return Store.copy_of(tables, str(tmp_path))


def assert_loaded_once(store):
    star = store.star()
    verify_store(star)
    assert values(star.teams, "team_name") == ["Auks", "Bees", "Newts", "Pikes"]
    assert values(star.teams)[:2] == [(1, "Auks"), (2, "Bees")]
    assert values(star.seasons, "season_year") == [2020, 2020, 2025]
    games = values(enriched_games(star), "game_id", "record_id", "home_team")
    assert games == [
        (50, None, "Auks"),
        (51, 8, "Auks"),
        (52, 9, "Newts"),
        (53, 4, "Pikes"),
    ]
    assert values(
        load.build_load_report(store.spark, store.root)
        .filter("attempts = 1")
        .drop("attempts")
    ) == [
        (1, "committed", [], 2, 0, 2),
        (2, "rolled_back", ["bad_score"], 2, 0, 0),
        (3, "committed", [], 2, 1, 1),
        (4, "rolled_back", ["bad_listed_year", "null_listed_name"], 0, 0, 0),
    ]
    assert values(store.read("skipped_games")) == [(5, 3, False, True, False)]


@pytest.mark.usefixtures("many_partitions")
def test_each_bundle_loads_atomically(tables, store):
    load.load_bundles(tables.bundles(), store.root)
    assert_loaded_once(store.newest())
    assert store.newest().version == store.version + 1


def test_reload_duplicates_games_but_not_teams_or_seasons(tables, store):
    load.load_bundles(tables.bundles(), store.root)
    first_load = store.newest().star()
    load.load_bundles(tables.bundles(), store.root)
    second_load = store.newest().star()
    assert (values(second_load.teams), values(second_load.seasons)) == (
        values(first_load.teams),
        values(first_load.seasons),
    )
    assert values(second_load.games.filter("bundle_id = 1"), "record_id") == [
        8,
        8,
        9,
        9,
    ]
    report = load.build_load_report(store.spark, store.root).filter("bundle_id = 1")
    assert values(report, "attempts", "games_read", "games_loaded") == [(2, 4, 4)]


@pytest.mark.parametrize("steps", range(5))
def test_load_interrupted_after_any_step_resumes_to_same_state(tables, store, steps):
    assert (
        len(
            list(
                islice(load.load_in_waves(tables.bundles(), store.root, waves=2), steps)
            )
        )
        == steps
    )
    load.resume_load(tables.bundles(), store.root)
    assert_loaded_once(store.newest())
    assert store.newest().marks == {}


def test_resuming_completed_load_commits_nothing(tables, store):
    load.resume_load(tables.bundles(), store.root)
    completed_version = store.newest().version
    load.resume_load(tables.bundles(), store.root)
    assert store.newest().version == completed_version


@pytest.mark.parametrize(
    "name", ["load_bundles", "skipped_bundle_games", "new_games_in_bundles"]
)
def test_duplicate_team_or_season_does_not_fan_out_joins(spark, make_tables, name):
    data_dir = make_tables(
        games=[game(1, home=3, season_id=7)],
        teams=teams("Auks", "Bees", "Auks"),
        seasons=[
            *seasons(2020),
            {"season_id": 7, "season_year": 2020, "season_type": REGULAR},
        ],
        bundle_games=[record(1), record(2, home_score="3"), record(3, away="Newts")],
    ).folder
    assert_matches_sql(
        discover_queries()[name](spark, data_dir),
        load_statements()[name],
        data_dir,
        GENERATED_ID_COLUMNS.get(name, ()),
    )


def test_quarantined_records_preserve_raw_values(tables, store):
    load.add_records(store, tables.read("bundle_games"))
    assert values(
        store.read("quarantined_records"), "record_id", "reason", "home_score"
    ) == [
        (5, "bad_score", "PPD"),
        (7, "bad_score", "PPD"),
    ]
    assert "Owls" not in values(store.read("teams"), "team_name")


@pytest.mark.parametrize(
    "table, upsert, size, reason",
    [
        ("teams", load.upsert_teams, 5, "null_listed_name"),
        ("seasons", load.upsert_seasons, 4, "bad_listed_year"),
    ],
)
def test_upsert_is_idempotent(tables, store, table, upsert, size, reason):
    upsert(tables.read(f"bundle_{table}"), store.root)
    first_upsert_rows = values(store.newest().read(table))
    upsert(tables.read(f"bundle_{table}"), store.root)
    assert values(store.newest().read(table)) == first_upsert_rows
    assert len({row[0] for row in first_upsert_rows}) == len(first_upsert_rows) == size
    assert first_upsert_rows[:2] == values(store.read(table))
    assert values(store.newest().read(f"rejected_{table}"), "bundle_id", "reason") == [
        (4, reason)
    ]
