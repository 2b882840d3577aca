"""Test that the physical table layout lets jobs skip unnecessary reads and writes."""

import json
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridledger.domain import TEAM_ID_COLUMNS
from gridledger.operators import franchises, loading, scorelines
from gridledger.operators.bundles import parse_records
from gridledger.operators.enrich import enriched_games, franchise_games
from gridledger.plans import load, maintenance, publish, summaries
from gridledger.plans.extract import land_documents
from gridledger.sources import layout
from gridledger.sources.footers import get_max_id
from gridledger.sources.landing import (
    land_scoreboards,
    read_landed_metadata,
    read_landing,
)
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables
from tests.plans import final_plan, count_scanned_rows, count_shuffles_with_column
from tests.rows import (
    aliases,
    at,
    game,
    record,
    make_response,
    season_id,
    seasons,
    teams,
    values,
    write_tables,
)

GAMES = 90_000
TEAMS = 30_000
YEARS = (2018, 2019, 2020)


def corrupt_row_groups(file: Path) -> None:
    """Corrupt a Parquet file's row groups so that reading any row fails, leaving the footer intact."""
    data = file.read_bytes()
    footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    file.write_bytes(data[:4] + b"\xff" * (footer_offset - 4) + data[footer_offset:])


def files_by_year(store: Store) -> dict[int, set[str]]:
    files = store.newest().read("games").inputFiles()
    return {
        year: {file for file in files if f"/season_id={season_id(year)}/" in file}
        for year in YEARS
    }


@pytest.fixture
def store(spark, make_tables, tmp_path):
    """Return a store with three seasons loaded in two batches. The Crows (team 3) appear only in 2019."""
    initial_store = Store.copy_of(
        make_tables(seasons=seasons(*YEARS)), f"{tmp_path}/my store"
    )
    for away_team in ("Bees", "Crows"):
        games = [
            record(
                year, season_year=str(year), away=away_team if year == 2019 else "Bees"
            )
            for year in YEARS
        ]
        load.load_records(
            make_tables(bundle_games=games).read("bundle_games"), initial_store.root
        )
    return initial_store.newest()


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Return skewed tables: team 1 is home in a third of games, team 2 is away in another third, others play a few."""
    rng = random.Random(3)
    games = [
        game(
            game_id,
            1 if game_id % 3 == 0 else rng.randint(3, TEAMS),
            2 if game_id % 3 == 1 else rng.randint(3, TEAMS),
            (
                [7 * rng.randrange(6) + 3 * rng.randrange(4) for _ in "ha"]
                if game_id
                else (11, 5)
            ),
            rng.choice(YEARS),
        )
        for game_id in range(GAMES)
    ]
    tables = {
        "games": games,
        "teams": teams(*(f"Team {team_id}" for team_id in range(1, TEAMS + 1))),
        "seasons": seasons(*YEARS),
        "team_aliases": aliases({"Team 7000": "Team 21000"}),
        "bundle_games": [
            record(i, 1, f"Team {i % 2 or i}", "Team 9") for i in range(500)
        ],
    }
    return Tables(spark, write_tables(tmp_path_factory.mktemp("league"), tables))


@pytest.fixture(scope="module")
def laid_out(spark, league, tmp_path_factory):
    session = spark.newSession()
    session.conf.set(layout.ROW_GROUP_CONFIG_KEY, "500")
    store = Store.copy_of(
        Tables(session, league.folder), str(tmp_path_factory.mktemp("laid_out"))
    )
    maintenance.compact_store(session, store.root)
    return Tables(spark, store.root)


@pytest.fixture(scope="module")
def bucketed(spark, league, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('bucketed')}/the analysts' copy"
    publish.publish_bucketed(league, folder, buckets=24)
    return Tables(spark, folder)


@pytest.fixture
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )


def test_season_deletion_opens_no_game_files(spark, store):
    before = files_by_year(store)
    contents = {
        file: file.read_bytes() for file in Path(store.root).glob("games/*/*/*.parquet")
    }
    for file in contents:
        # Intentionally corrupt the file; it is restored below.
        file.write_bytes(b"not parquet")
    maintenance.delete_seasons_before(spark, store.root, first_kept_year=2019)
    assert files_by_year(store) == before | {2018: set()} and len(before[2020]) == 2
    for file, content in contents.items():
        file.write_bytes(content)
    assert values(enriched_games(store.newest().star()), "season_year") == [
        2019,
        2019,
        2020,
        2020,
    ]
    assert store.read("games").count() == 6


def test_team_removal_and_game_merge_rewrite_only_affected_partitions(
    spark, make_tables, store
):
    before = files_by_year(store)
    requests = make_tables(
        removals=[
            {"removal_id": 1, "team_id": 3},
            {"removal_id": 2, "team_id": 99, "season_id": 99},
        ],
        staged_games=[game(1, score=(3, 3), year=2020, stage_id=1, changed_at=at())],
    )
    for _ in range(2):
        maintenance.remove_teams_and_seasons(requests.read("removals"), store.root)
        assert files_by_year(store) == before | {2019: {min(before[2019])}}
    maintenance.merge_staged_games(requests.read("staged_games"), store.root)
    after = files_by_year(store)
    assert after[2018] == {max(before[2018])} and after[2020] > before[2020]
    remaining_df = enriched_games(Tables(spark, store.root).star())
    assert values(remaining_df, "game_id", "season_year") == [
        (1, 2020),
        (2, 2019),
        (3, 2020),
        (4, 2018),
        (6, 2020),
    ]


def test_team_removal_above_filter_limit_rewrites_only_affected_partitions(
    spark, make_tables, store
):
    summaries.initialize_scoreline_counts(spark, store.root)
    before = files_by_year(store)
    requests = [
        {"removal_id": team, "team_id": team, "season_id": season_id(2018)}
        for team in range(3, 1500)
    ]
    maintenance.remove_teams_and_seasons(
        make_tables(removals=requests).read("removals"), store.root
    )
    assert files_by_year(store) == before | {2018: set(), 2019: {min(before[2019])}}
    assert values(store.newest().read(summaries.SCORELINE_COUNTS)) == [(20, 17, 3)]


def test_season_deletion_updates_scoreline_counts_without_scanning_other_seasons(
    spark, store
):
    summaries.initialize_scoreline_counts(spark, store.root)
    for year in (2019, 2020):
        for file in Path(store.root).glob(
            f"games/*/season_id={season_id(year)}/*.parquet"
        ):
            corrupt_row_groups(file)
    maintenance.delete_seasons_before(spark, store.root, first_kept_year=2019)
    assert values(store.newest().read(summaries.SCORELINE_COUNTS)) == [(20, 17, 4)]


def test_compaction_rewrites_only_fragmented_seasons(spark, store):
    maintenance.compact_store(spark, store.root)
    before = files_by_year(store)
    latest_store = store.newest()
    assert len(latest_store.parts("games")) == 1
    for predicate in ("game_id = 6", "false"):
        latest_store.append(
            games=store.read("games")
            .filter(predicate)
            .withColumn("game_id", F.expr("7L"))
        )
    latest_store.commit()
    maintenance.compact_store(spark, store.root)
    after = files_by_year(store)
    assert after == before | {2020: after[2020]} and after[2020].isdisjoint(
        before[2020]
    )
    assert len(store.newest().parts("games")) == len(YEARS)
    maintenance.compact_store(spark, store.root)
    assert files_by_year(store) == after
    assert values(store.newest().read("games"), "game_id") == [1, 2, 3, 4, 5, 6, 7]


def test_consolidation_rewrites_only_partitions_with_remapped_or_duplicate_games(
    spark, make_tables, store
):
    misspelled_record = record(1, season_year="2019", home="AUKS", home_score="3")
    load.load_records(
        make_tables(bundle_games=[misspelled_record]).read("bundle_games"), store.root
    )
    summaries.initialize_scoreline_counts(spark, store.root)
    before = {year: sorted(files) for year, files in files_by_year(store).items()}
    maintenance.consolidate_store(spark, store.root)
    after = files_by_year(store)
    assert (after[2018], after[2020]) == ({before[2018][0]}, {before[2020][0]})
    assert after[2019] & set(before[2019]) == set(before[2019][:2])
    maintenance.consolidate_store(spark, store.root)
    assert files_by_year(store) == after
    remaining_df = enriched_games(store.newest().star())
    assert values(remaining_df, "game_id", "home_team") == [
        (game_id, "Auks") for game_id in (1, 2, 3, 5, 7)
    ]
    assert values(store.newest().read(summaries.SCORELINE_COUNTS)) == [
        (3, 17, 1),
        (20, 17, 4),
    ]


def test_season_filter_prunes_partitions_in_copied_store(spark, store, tmp_path):
    store_copy = Store.copy_of(Tables(spark, store.root), f"{tmp_path}/copy")
    assert (
        count_scanned_rows(
            store_copy.read("games").filter(F.col("season_id") == season_id(2019)),
            "game_id",
        )
        == 2
    )


def test_rare_score_lookup_scans_few_row_groups(league, laid_out):
    baseline_df, clustered_df = (
        scorelines.find_games(tables.star(), 11, 5) for tables in (league, laid_out)
    )
    assert count_scanned_rows(baseline_df, "game_id") == GAMES
    assert 0 < count_scanned_rows(clustered_df, "game_id") <= 500 * len(YEARS)
    assert values(clustered_df) == values(baseline_df) != []


def test_common_score_lookup_scans_few_extra_rows(league, laid_out):
    baseline_df, clustered_df = (
        scorelines.find_games(tables.star(), 20, 17) for tables in (league, laid_out)
    )
    assert count_scanned_rows(
        clustered_df, "game_id"
    ) <= baseline_df.count() + 4 * 500 * len(YEARS)
    assert values(clustered_df) == values(baseline_df)


def test_franchise_lookup_skips_row_groups_using_bloom_filters(
    configure, league, laid_out
):
    def get_franchise_games(tables):
        return franchises.games_of(tables.star(), league.aliases(), "Team 21000")

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    expected = values(get_franchise_games(league))
    assert values(get_franchise_games(laid_out)) == expected != []
    assert (
        "Or(In(home_team_id, [21000,7000]),In(away_team_id, [21000,7000]))"
        in final_plan(get_franchise_games(laid_out))
    )
    assert (
        count_scanned_rows(get_franchise_games(laid_out), "game_id")
        <= 500 * (len(expected) + 5)
        < GAMES / 8
    )
    configure({"parquet.filter.bloom.enabled": "false"})
    assert count_scanned_rows(get_franchise_games(laid_out), "game_id") > GAMES / 2


@pytest.mark.parametrize(
    "sides", [TEAM_ID_COLUMNS, TEAM_ID_COLUMNS[::-1]], ids=["few hosts", "few visitors"]
)
def test_row_groups_are_skipped_when_one_team_column_has_low_cardinality(
    spark, configure, tmp_path, sides
):
    configure({layout.ROW_GROUP_CONFIG_KEY: "500"})
    games = spark.range(20_000).selectExpr(
        "id AS game_id",
        "1 AS season_id",
        "7 AS home_score",
        "3 AS away_score",
        f"id % 9 AS {sides[0]}",
    )
    layout.write_games(
        games.withColumn(sides[1], F.expr("game_id * 7919 % 20000")),
        str(tmp_path),
        "only",
    )
    team_games = spark.read.parquet(str(tmp_path)).filter(
        "home_team_id = 10000 OR away_team_id = 10000"
    )
    assert team_games.count() == 1
    assert count_scanned_rows(team_games, "game_id") <= 3 * 500


def test_small_row_groups_have_small_bloom_filters(laid_out):
    file_glob = f"{laid_out.folder}/games/*/*/*.parquet"
    sizes = duckdb.sql(
        f"SELECT max(bloom_filter_length) FROM parquet_metadata('{file_glob}')"
    )
    assert 0 < sizes.fetchall()[0][0] < 4096


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "named",
    [lambda star, _: enriched_games(star), franchise_games],
    ids=["teams", "franchises"],
)
def test_bucketed_join_shuffles_games_once_and_splits_skewed_away_team(
    league, bucketed, named
):
    baseline_df, bucketed_df = (
        named(tables.star(), tables.aliases()) for tables in (league, bucketed)
    )
    assert (
        count_shuffles_with_column(baseline_df, "game_id"),
        count_shuffles_with_column(bucketed_df, "game_id"),
    ) == (2, 1)
    assert re.search(r"Join\(skew=true\) \[away_team_id", final_plan(bucketed_df))
    assert sorted(bucketed_df.columns) == sorted(baseline_df.columns)
    assert bucketed_df.select(baseline_df.columns).toArrow().sort_by(
        "game_id"
    ) == baseline_df.toArrow().sort_by("game_id")


@pytest.mark.usefixtures("without_broadcasts")
def test_bucketed_team_id_lookup_shuffles_records_once(league, bucketed):
    baseline_df, bucketed_df = (
        loading.with_stored_ids(
            parse_records(tables.bundles().games),
            tables.read("teams"),
            tables.read("seasons"),
        )
        for tables in (league, bucketed)
    )
    assert (
        count_shuffles_with_column(baseline_df, "record_id"),
        count_shuffles_with_column(bucketed_df, "record_id"),
    ) == (2, 1)
    assert values(bucketed_df, *baseline_df.columns) == values(baseline_df) != []


def test_skewed_home_team_is_distributed_across_buckets(spark, bucketed):
    buckets = [
        pq.read_table(file)
        for file in Path(bucketed.folder).glob("games.parquet/*.parquet")
    ]
    assert len(buckets) == 24 and max(map(len, buckets)) < 2 * GAMES / 24
    assert sum(1 in bucket["home_team_id"].to_pylist() for bucket in buckets) > 12
    assert spark.catalog.listTables() == []


def test_load_assigns_next_id_without_scanning_stored_games(
    spark, make_tables, tmp_path
):
    tables = make_tables(
        games=[game(game_id) for game_id in (7, 41, -3)],
        teams=teams("Auks", "Bees"),
        seasons=seasons(2020),
        bundle_games=[record(1), record(2)],
    )
    corrupt_row_groups(Path(tables.folder, "games.parquet"))
    store = Store.copy_of(tables, str(tmp_path))
    load.load_bundles(tables.bundles(), store.root)
    load.load_records(tables.read("bundle_games"), store.root)
    assert values(store.newest().star(appended_since=store).games, "game_id") == [
        42,
        43,
        44,
        45,
    ]


@pytest.mark.parametrize("statistics", [True, False])
@pytest.mark.parametrize(
    ("ids", "highest"), [([5, None, 2**40, 9], 2**40), ([-4], 0), ([None], 0), ([], 0)]
)
def test_get_max_id_with_and_without_statistics(
    spark, tmp_path, statistics, ids, highest
):
    pq.write_table(
        pa.table({"id": pa.array(ids, pa.int64())}),
        tmp_path / "ids.parquet",
        write_statistics=statistics,
    )
    assert get_max_id(spark, [str(tmp_path)], "id") == highest


def test_incremental_landing_does_not_read_existing_bodies(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing area"
    for i, year in enumerate([2020, 2021, 2020]):
        source_file = tmp_path / "saved" / f"calendar_year={year}" / f"{i}.json"
        source_file.parent.mkdir(parents=True, exist_ok=True)
        source_file.write_text("{}")
        land_documents(spark, f"{tmp_path}/saved", landing_dir)
        for file in Path(landing_dir).glob("calendar_year=*/*.json"):
            # Intentionally corrupt the landed file; the next run must not open it.
            file.write_text("not JSON")
    assert values(
        read_landed_metadata(spark, landing_dir), "payload_id", "file_name"
    ) == [(1, "0.json"), (2, "1.json"), (3, "2.json")]


def test_landing_index_tracks_externally_added_and_deleted_files(
    spark, make_tables, tmp_path
):
    responses = make_tables(
        scoreboards=[make_response(i, 2020 + i) for i in range(3)]
    ).read("scoreboards")
    land_scoreboards(responses.filter("payload_id < 2"), str(tmp_path))
    next(tmp_path.glob("calendar_year=2020/*.json")).unlink()
    (tmp_path / "calendar_year=2021" / "by hand.json").write_text(
        json.dumps({"payload_id": 2, "http_status": 503})
    )
    land_scoreboards(responses, str(tmp_path))
    expected = [(0, 200), (1, 200), (2, 503)]
    for df in (
        read_landing(spark, str(tmp_path)),
        read_landed_metadata(spark, str(tmp_path)),
    ):
        assert values(df, "payload_id", "http_status") == expected
