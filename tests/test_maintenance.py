import pytest

from gridledger.operators.constraints import (
    PRIMARY_KEYS,
    IntegrityError,
    build_integrity_report,
    find_store_violations,
    verify_store,
)
from gridledger.operators.scorelines import scoreline_counts
from gridledger.plans import load, maintenance, summaries
from gridledger.plans.rebuild import reset_store
from gridledger.plans.restore import restore_store
from gridledger.queries import store as queries
from gridledger.sources.store import Store
from tests.rows import at, game, record, seasons, teams, values


@pytest.fixture
def tables(make_tables):
    return make_tables(
        games=[game(1), game(2, score=(3, 0)), game(3, away=3)],
        teams=teams("Auks", "Bees", "Crows"),
        seasons=seasons(2020),
        staged_games=[
            game(2, score=(6, 0), stage_id=1, changed_at=at(1)),
            game(2, score=(9, 0), stage_id=2, changed_at=at(0)),
            game(2, home=99, stage_id=3, changed_at=at(2)),
            game(4, stage_id=4, changed_at=at(0)),
            game(1, stage_id=5, changed_at=at(0)),
        ],
        removals=[{"removal_id": 1, "team_id": 3}],
        bundle_games=[record(1, home_score="2")],
    )


@pytest.fixture
def store(tables, tmp_path):
    return Store.copy_of(tables, str(tmp_path))


def test_merge_is_idempotent(tables, store):
    maintenance.merge_staged_games(tables.read("staged_games"), store.root)
    first_merge = store.newest()
    assert values(first_merge.read("games"), "game_id", "home_score") == [
        (1, 20),
        (2, 6),
        (3, 20),
        (4, 20),
    ]
    assert values(first_merge.read("game_changes"), "game_id", "outcome") == [
        (2, "updated"),
        (4, "inserted"),
    ]
    quarantined = values(
        first_merge.read("quarantined_edits"), "stage_id", "violations"
    )
    assert quarantined == [(3, [("reference", "home_team_id", "99")])]
    maintenance.merge_staged_games(tables.read("staged_games"), store.root)
    assert store.newest().parts("games") == first_merge.parts("games")


@pytest.mark.parametrize(
    "job, table",
    [
        (maintenance.merge_staged_games, "staged_games"),
        (maintenance.remove_teams_and_seasons, "removals"),
    ],
)
def test_failure_before_commit_leaves_store_unchanged(
    tables, store, monkeypatch, job, table
):
    def fail_commit(_):
        raise InterruptedError

    monkeypatch.setattr(Store, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        job(tables.read(table), store.root)
    assert values(store.newest().read("games"), "game_id", "home_score") == [
        (1, 20),
        (2, 3),
        (3, 20),
    ]


def test_scoreline_counts_stay_in_sync_after_merges_loads_and_deletes(
    spark, tables, store
):
    summaries.initialize_scoreline_counts(spark, store.root)
    for job, job_input in [
        (maintenance.merge_staged_games, tables.read("staged_games")),
        (maintenance.merge_staged_games, tables.read("staged_games")),
        (load.load_bundles, tables.bundles()),
        (maintenance.remove_teams_and_seasons, tables.read("removals")),
        (maintenance.remove_teams_and_seasons, tables.read("removals")),
    ]:
        job(job_input, store.root)
        counts = values(store.newest().read(summaries.SCORELINE_COUNTS))
        assert counts == values(scoreline_counts(store.newest().read("games")))
    assert counts == [(2, 17, 1), (6, 0, 1), (20, 17, 2)]


def test_compaction_preserves_all_rows(spark, tables, store):
    load.load_bundles(tables.bundles(), store.root)
    before = store.newest()
    maintenance.compact_store(spark, store.root)
    after = store.newest()
    assert (len(before.parts("games")), len(after.parts("games"))) == (2, 1)
    assert values(after.read("games")) == values(before.read("games"))


def test_reset_empties_tables_and_preserves_schemas(spark, store):
    reset_store(spark, store.root)
    for table, df in vars(store.newest().star()).items():
        assert df.isEmpty()
        assert df.dtypes == store.read(table).dtypes


def test_detects_all_constraint_violation_types(make_tables):
    star = make_tables(
        games=[game(1), game(2, away=9, round_name="Playoffs")],
        teams=teams("Auks", "Auks", None, None),
        seasons=[
            *seasons(2020),
            {"season_id": 7, "season_year": 2020, "season_type": "preseason"},
        ],
    ).star()
    assert values(find_store_violations(star)) == [
        ("games", 2, "domain", "round_name", "Playoffs"),
        ("games", 2, "reference", "away_team_id", "9"),
        ("seasons", 7, "domain", "season_type", "preseason"),
        ("teams", 1, "unique", "team_name", "Auks"),
        ("teams", 2, "unique", "team_name", "Auks"),
        ("teams", 3, "not_null", "team_name", None),
        ("teams", 4, "not_null", "team_name", None),
    ]
    assert values(build_integrity_report(star).filter("bad_rows > 0")) == [
        ("games", "domain", "round_name", 1),
        ("games", "reference", "away_team_id", 1),
        ("seasons", "domain", "season_type", 1),
        ("teams", "not_null", "team_name", 2),
        ("teams", "unique", "team_name", 2),
    ]
    with pytest.raises(IntegrityError, match="Playoffs"):
        verify_store(star)


@pytest.mark.parametrize("loaded", [5, 300])
def test_duplicate_filter_stays_in_sync_after_loads_and_merges(
    spark, tables, make_tables, store, loaded
):
    def make_records(*rows):
        return make_tables(bundle_games=rows).read("bundle_games")

    summaries.save_game_filter(spark, store.root)
    new_df = make_records(
        *(record(i, home="Newts", home_score=str(i)) for i in range(loaded))
    )
    load.load_records(new_df, store.root)
    maintenance.merge_staged_games(tables.read("staged_games"), store.root)
    stored_df = new_df.union(
        make_records(record(-1), record(-2, home_score="6", away_score="0"))
    )
    assert all(
        values(
            summaries.flag_possible_duplicates(stored_df, store.root), "maybe_stored"
        )
    )
    unseen_df = make_records(
        *(record(i, home="Owls", home_score=str(i)) for i in range(300))
    )
    assert (
        sum(
            values(
                summaries.flag_possible_duplicates(unseen_df, store.root),
                "maybe_stored",
            )
        )
        <= 6
    )


def test_consolidation_merges_name_variants_then_deduplicates_games(
    spark, make_tables, tmp_path
):
    incomplete_fields = {"score": (None, 3), "week_number": None}
    tables = make_tables(
        teams=teams("St. Auks", "ST AUKS", "Bées", "bees", "...", "-"),
        seasons=seasons(2020),
        games=[
            game(1, 1, 3, **incomplete_fields),
            game(2, 2, 4, **incomplete_fields),
            game(3, 4, 2, **incomplete_fields),
            game(4, 3, 3),
            game(5, 5, 6),
        ],
    )
    assert values(
        queries.consolidate_store(spark, tables.folder).drop("season_year")
    ) == [
        (1, 2, 3, "ST AUKS", "Bées", None, 3, 2),
        (3, 3, 2, "Bées", "ST AUKS", None, 3, 1),
        (4, 3, 3, "Bées", "Bées", 20, 17, 1),
        (5, 5, 6, "...", "-", 20, 17, 1),
    ]
    store = Store.copy_of(tables, str(tmp_path))
    for merged_teams, merged_games in [
        ([(1, "St. Auks", 2), (4, "bees", 3)], [(2, 1, 2)]),
        ([], []),
    ]:
        maintenance.consolidate_store(spark, store.root)
        consolidated = store.newest()
        assert values(consolidated.read("teams"), "team_id") == [2, 3, 5, 6]
        assert values(consolidated.read("merged_teams")) == merged_teams
        assert values(consolidated.read("merged_games")) == merged_games


def test_restore_keeps_first_valid_row_per_key(spark, make_tables, tmp_path):
    def add_row_ids(*rows):
        return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]

    team_rows = [(1, None), (1, "Auks"), (1, "Bees"), (2, "Bees"), (3, "Crows")]
    dump = make_tables(
        dump_teams=add_row_ids(
            *({"team_id": team_id, "team_name": name} for team_id, name in team_rows)
        ),
        dump_seasons=add_row_ids(
            seasons(2020)[0] | {"season_type": "preseason"}, *seasons(2020)
        ),
        dump_games=add_row_ids(
            game(7, away=2),
            game(7, away=3),
            game(7, away=3),
            game(8, away=9, round_name="Final"),
        ),
    )
    restore_store(spark, dump.folder, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert values(store.read("teams")) == [(1, "Auks"), (3, "Crows")]
    assert values(store.read("games"), "game_id", "away_team_id") == [(7, 3)]
    assert {
        table: values(store.read(f"quarantined_{table}"), "row_id", "outcome")
        for table in PRIMARY_KEYS
    } == {
        "games": [(0, "reference"), (2, "unique"), (3, "domain")],
        "teams": [(0, "not_null"), (2, "unique"), (3, "unique")],
        "seasons": [(0, "domain")],
    }
