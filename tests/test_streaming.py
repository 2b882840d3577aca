"""Streaming tests with explicit micro-batches. `test_named_queries` replays whole tables through the same jobs."""

from functools import partial

import pytest

from gridledger import schemas
from gridledger.operators.constraints import verify_store
from gridledger.operators.enrich import enriched_games
from gridledger.sources.snapshots import Snapshot
from gridledger.sources.store import Store
from gridledger.streaming import ingest, live, scorelines, sinks
from gridledger.streaming.inbox import run_available_now, read_inbox
from tests.rows import (
    event,
    game,
    poll,
    record,
    make_response,
    seasons,
    teams,
    values,
    write_table,
)


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Write rows as one micro-batch, run the job from its checkpoint, and return the latest output snapshot."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_batch(job, table, rows, *static_dfs):
        if rows:
            write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows)
        run_available_now(
            job(
                read_inbox(spark, str(inbox), schemas.SCHEMAS_BY_TABLE[table]),
                *static_dfs,
                out,
            )
        )
        return Snapshot(spark, out)

    return run_batch


def crash_on_commit(monkeypatch, *, committed: bool) -> None:
    original_commit = Snapshot.commit

    def crash(snapshot):
        if committed:
            original_commit(snapshot)
        raise InterruptedError("crash made up for the test")

    monkeypatch.setattr(Snapshot, "commit", crash)


@pytest.mark.parametrize("committed", [False, True])
def test_counts_recover_from_crash_before_or_after_commit(
    deliver, monkeypatch, committed
):
    job = scorelines.count_scorelines
    deliver(job, "games", [game(3)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        crash_on_commit(patch, committed=committed)
        deliver(job, "games", [game(1)])
    assert values(scorelines.COUNTS.read(deliver(job, "games", [game(2)]))) == [
        (20, 17, 3, 3)
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_batch_is_loaded_exactly_once(
    spark, deliver, out, monkeypatch, committed
):
    job = ingest.load_records
    deliver(job, "bundle_games", [record(1)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        crash_on_commit(patch, committed=committed)
        deliver(
            job,
            "bundle_games",
            [record(2, home="Crows"), record(3, home="Dabs", season_type="preseason")],
        )
    deliver(job, "bundle_games", [])
    store = Store(spark, out)
    verify_store(store.star())
    assert values(store.read("games"), "record_id") == [1, 2]
    assert values(store.read("teams"), "team_name") == ["Auks", "Bees", "Crows"]
    assert values(store.read("quarantined_records"), "record_id", "reason") == [
        (3, "bad_type")
    ]


def test_job_fails_when_checkpoint_is_behind_output(spark, deliver, out):
    snapshot = Snapshot(spark, out)
    snapshot.marks[scorelines.COUNTS.name] = 5
    snapshot.commit()
    with pytest.raises(Exception, match="already has batch 5"):
        deliver(scorelines.count_scorelines, "games", [game(1)])


def test_extract_quarantines_invalid_responses(spark, deliver, out):
    deliver(
        ingest.extract_records,
        "scoreboards",
        [make_response(1, 2031, event(2030)), make_response(2, 2020, body=None)],
    )
    deliver(
        ingest.extract_records,
        "scoreboards",
        [make_response(3, 2020, event(2020), http_status=500)],
    )
    assert values(ingest.read_records(spark, out), "payload_id", "season_year") == [
        (1, 2030)
    ]
    rejected_df = ingest.read_rejected_documents(spark, out)
    assert values(rejected_df, "payload_id", "state") == [
        (2, "unreadable"),
        (3, "failed"),
    ]


def test_stale_and_duplicate_polls_do_not_overwrite_latest_score(deliver):
    deliver(live.keep_latest_scores, "score_polls", [poll(1, 30, (7, 0))])
    snapshot = deliver(
        live.keep_latest_scores,
        "score_polls",
        [poll(2, 10, (0, 0)), poll(1, 30, (7, 0))],
    )
    assert values(
        live.LATEST_SCORES.read(snapshot), "poll_id", "home_score", "polls"
    ) == [(1, 7, 2)]


def test_corrected_final_retracts_previous_result_from_standings(deliver, make_tables):
    aliases_df = make_tables().read("team_aliases")

    def update_standings(*polls):
        snapshot = deliver(live.keep_standings, "score_polls", polls, aliases_df)
        return values(live.STANDINGS.read(snapshot).drop("season_year"))

    assert update_standings(poll(1, 0, (7, 3), completed=True)) == [
        ("Auks", 1, 0, 0, 7, 3),
        ("Bees", 0, 1, 0, 3, 7),
    ]
    corrected_poll = poll(2, 5, (3, 3), away="Crows", completed=True)
    assert update_standings(corrected_poll) == [
        ("Auks", 0, 0, 1, 3, 3),
        ("Crows", 0, 0, 1, 3, 3),
    ]
    assert update_standings(poll(3, 9, (0, 2), completed=True)) == [
        ("Auks", 0, 1, 0, 0, 2),
        ("Bees", 1, 0, 0, 2, 0),
    ]


def test_late_poll_updates_lead_changes(deliver):
    deliver(
        live.keep_lead_changes,
        "score_polls",
        [poll(1, 0, (3, 0)), poll(2, 60, (10, 7))],
    )
    snapshot = deliver(
        live.keep_lead_changes, "score_polls", [poll(3, 30, (3, 7)), poll(1, 0, (3, 0))]
    )
    assert values(live.LEAD_CHANGES.read(snapshot)) == [(1, 3, 2, 2, 3, 4)]


def test_late_poll_merges_sessions_across_compaction(deliver, monkeypatch):
    monkeypatch.setattr(sinks, "_PARTS_BEFORE_COMPACTION", 2)
    job = live.keep_polling_sessions
    deliver(job, "score_polls", [poll(1, 0, (0, 0)), poll(9, 0, (0, 0), event_id=2)])
    before_merge = deliver(job, "score_polls", [poll(2, 120, (0, 0))])
    assert values(live.SESSIONS.read(before_merge), "event_id", "polls") == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]
    after_merge = deliver(job, "score_polls", [poll(3, 60, (0, 0))])
    assert values(live.SESSIONS.read(after_merge), "event_id", "polls") == [
        (1, 3),
        (2, 1),
    ]
    assert len(after_merge.parts(live.SESSIONS.name)) == 2


def test_unconfigured_spark_session_uses_rocksdb_state_store(spark, tmp_path, out):
    session = spark.newSession()
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox" / "0.parquet", "score_polls", [poll(1, 0, (0, 0))])
    writer = live.keep_latest_scores(
        read_inbox(session, f"{tmp_path}/inbox", schemas.SCORE_POLLS), out
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    operators = query.recentProgress[0].stateOperators
    assert operators and all(
        "rocksdbPutCount" in operator.customMetrics for operator in operators
    )


def test_detail_lookup_scans_only_matching_key_ranges(spark, configure, out):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    details = sinks.LiveTable("details", ["event_id", "poll_id"])
    snapshot = Snapshot(spark, out)
    details.upsert(
        snapshot,
        spark.range(20_000, numPartitions=1).selectExpr(
            "id % 2000 AS event_id", "id AS poll_id"
        ),
    )
    matched_df = details.read(
        snapshot, among=spark.sql("VALUES (7L), (1998L), (1999L) AS touched(event_id)")
    )
    assert len(matched_df.collect()) == 30
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000


def test_compaction_skips_large_old_part_and_preserves_tombstones(
    spark, out, monkeypatch
):
    monkeypatch.setattr(sinks, "_PARTS_BEFORE_COMPACTION", 3)
    table = sinks.LiveTable("table", ["id"], exists="alive")
    snapshot = Snapshot(spark, out)
    for key_range, is_active in [
        ((0, 50_000), True),
        ((0, 1), False),
        ((1, 2), False),
        ((2, 3), False),
    ]:
        table.upsert(
            snapshot, spark.range(*key_range).selectExpr("id", f"{is_active} AS alive")
        )
        snapshot.commit()
    assert snapshot.parts("table")[:-2] == Snapshot(spark, out, version=1).parts(
        "table"
    )
    assert table.read(snapshot).count() == 50_000 - 3


def test_corrected_final_is_upserted_with_same_game_id(
    spark, deliver, out, make_tables, monkeypatch
):
    initial_store = Store.copy_of(
        make_tables(
            games=[game(50)], teams=teams("Auks", "Bees"), seasons=seasons(2020)
        ),
        out,
    )
    job = ingest.load_finals
    final_poll = partial(poll, completed=True)
    deliver(
        job,
        "score_polls",
        [
            final_poll(1, 10, (7, 3)),
            final_poll(2, 11, (0, 2), event_id=2),
            poll(3, 12, (9, 9)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        crash_on_commit(patch, committed=False)
        deliver(
            job,
            "score_polls",
            [
                final_poll(4, 20, (7, 6), away="Crows"),
                final_poll(5, 5, (1, 1), event_id=2),
            ],
        )
    deliver(job, "score_polls", [])
    store = initial_store.newest()
    verify_store(store.star())
    assert values(
        enriched_games(store.star()), "game_id", "away_team", "home_score", "away_score"
    ) == [
        (50, "Bees", 20, 17),
        (51, "Crows", 7, 6),
        (52, "Bees", 0, 2),
    ]
    assert store.parts("games")[:1] == initial_store.parts("games")
