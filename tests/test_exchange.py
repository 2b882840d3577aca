"""Test exporting and importing stored games via bundles, the published table and a database."""

import json
from dataclasses import replace

import pytest

from gridledger.domain import NAMED_GAME_VALUE_COLUMNS
from gridledger.operators.enrich import enriched_games
from gridledger.plans import load, publish
from gridledger.sources.bundles import read_bundles, read_documents, write_documents
from gridledger.sources.database import trial_database
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables
from tests.rows import REGULAR, game, record, seasons, teams, values


def test_export_and_load_round_trip(spark, unruly_dir, tmp_path):
    original = Tables(spark, unruly_dir).star()
    publish.export_bundle(original, f"{tmp_path}/bundle")
    load.load_bundles(read_bundles(spark, f"{tmp_path}/bundle"), f"{tmp_path}/store")
    restored = Store(spark, f"{tmp_path}/store").star()
    non_date_columns = [
        column for column in NAMED_GAME_VALUE_COLUMNS if column != "game_date"
    ]
    assert values(enriched_games(restored), *non_date_columns) == values(
        enriched_games(original), *non_date_columns
    )
    assert values(restored.teams, "team_name") == values(original.teams, "team_name")
    assert values(restored.seasons.drop("season_id")) == values(
        original.seasons.drop("season_id")
    )


def test_resume_load_ingests_each_export_exactly_once(spark, make_tables, tmp_path):
    for score in (3, 7):
        star = make_tables(
            games=[game(1, score=(score, 0))],
            teams=teams("Auks", "Bees"),
            seasons=seasons(2020),
        ).star()
        publish.export_bundle(star, f"{tmp_path}/bundle")
        for _ in range(2):
            load.resume_load(
                read_bundles(spark, f"{tmp_path}/bundle"), f"{tmp_path}/store"
            )
    assert values(Store(spark, f"{tmp_path}/store").read("games"), "home_score") == [
        3,
        7,
    ]


def test_document_round_trip_preserves_bundle_teams_and_seasons(
    spark, unruly_dir, tmp_path
):
    bundles = Tables(spark, unruly_dir).bundles()
    write_documents(bundles, f"{tmp_path}/documents")
    restored = read_documents(spark, f"{tmp_path}/documents")
    assert values(restored.teams) == values(bundles.teams)
    assert values(restored.seasons) == values(bundles.seasons)


def test_document_layout(make_tables, tmp_path):
    games = [
        record(2, week_number="01", home_score=None),
        record(1, week_number="12", game_date="2020-1-5"),
        record(3, bundle_id=2),
    ]
    write_documents(make_tables(bundle_games=games).bundles(), f"{tmp_path}/documents")
    texts = sorted(file.read_text() for file in tmp_path.glob("documents/*/part-*"))
    first_doc, _ = (json.loads(text) for text in texts)
    assert texts[0].count("\n") > 10
    assert [
        (game["week_number"], "game_date" in game) for game in first_doc["games"]
    ] == [(12, True), ("01", False)]
    assert first_doc["games"][1]["home_score"] is None


def test_loads_document_with_short_keys_and_no_id(spark, tmp_path):
    game_fields = {
        key: value
        for key, value in record(1).items()
        if key not in ("record_id", "bundle_id", "week_number")
    }
    document = {
        "teams": ["Auks", "Bees"],
        "seasons": [{"year": "2020", "type": REGULAR}],
        "games": [
            game_fields | {"week": 3, "date": "1970-1-2"},
            game_fields | {"week": "Unknown Week"},
        ],
    }
    (tmp_path / "all_years.json").write_text(json.dumps(document, indent=4))
    load.load_bundles(
        read_documents(spark, f"{tmp_path}/all_years.json"), f"{tmp_path}/store"
    )
    games = Store(spark, f"{tmp_path}/store").read("games")
    assert values(games, "game_id", "week_number", "unix_seconds(game_date)") == [
        (1, 3, 86_400),
        (2, None, 0),
    ]


def test_publish_overwrites_table_and_supports_partition_pruning(
    spark, make_tables, tmp_path
):
    for years in ([2018, 2019], [2019, 2020]):
        games = [game(year, year=year) for year in years]
        star = make_tables(
            games=games, teams=teams("Auks"), seasons=seasons(*years)
        ).star()
        publish.publish_games(star, str(tmp_path))
    assert values(publish.read_published_games(spark, str(tmp_path)), "game_id") == [
        2019,
        2020,
    ]
    # Corrupt the 2019 partition to verify that reading 2020 does not scan it.
    next(tmp_path.glob("*/season_year=2019/*.parquet")).write_bytes(b"not parquet")
    games_2020 = publish.read_published_games(spark, str(tmp_path)).filter(
        "season_year = 2020"
    )
    assert values(games_2020, "home_team", "away_team") == [("Auks", None)]


@pytest.fixture
def database(spark):
    with trial_database(spark) as database:
        database.create_tables()
        yield replace(database, connections=3)
