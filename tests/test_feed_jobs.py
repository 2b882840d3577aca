import hashlib
import json
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridledger.domain import POST_SEASON_ROUNDS
from gridledger.functions.parsing import format_utc_date
from gridledger.operators.feed import get_latest_events, parse_documents
from gridledger.operators.feed_fields import profile_fields
from gridledger.plans import load
from gridledger.plans.extract import extract_landing
from gridledger.plans.rebuild import rebuild_store
from gridledger.plans.reports import refresh_season_reports, write_season_reports
from gridledger.plans.update import backfill_dates, update_store
from gridledger.sources.landing import land_scoreboards, read_landing
from gridledger.sources.reports import read_reports
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables
from tests.rows import (
    POST,
    REGULAR,
    at,
    event,
    game,
    record,
    make_response,
    seasons,
    teams,
    values,
)


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(folder.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def read_season_report(folder: Path, year: int) -> dict:
    (file,) = folder.glob(f"season_year={year}/[!.]*")
    return json.loads(file.read_text())


@pytest.fixture
def scoreboards(make_tables):
    responses = [
        make_response(
            1, 2020, event(2020, week=None), event(2020, home_score="PPD", home="Crows")
        ),
        make_response(2, 2020, event(2020), http_status=503),
        # Intentionally truncated response body.
        make_response(3, 2021, body='{"events": [{"id"'),
        make_response(4, 2022, event(2022, away="Dabs")),
        make_response(
            5, 2023, event(2022, week=18, away=None), fetched_at=at(1e-6, days=9)
        ),
    ]
    return make_tables(scoreboards=responses).read("scoreboards")


def test_landing_round_trip_is_lossless(spark, scoreboards, unruly_dir, tmp_path):
    responses = scoreboards.union(Tables(spark, unruly_dir).read("scoreboards"))
    land_scoreboards(responses, str(tmp_path))
    assert values(read_landing(spark, str(tmp_path)), *responses.columns) == values(
        responses
    )
    assert (tmp_path / "calendar_year=2020").is_dir()


def test_extract_overwrites_export_and_lists_rejected_responses(
    spark, scoreboards, tmp_path
):
    land_scoreboards(scoreboards, f"{tmp_path}/landing")
    extract_landing(spark, f"{tmp_path}/landing", str(tmp_path), [2020, 2022])
    extract_landing(spark, f"{tmp_path}/landing", str(tmp_path), [2020])
    assert [game["week_number"] for game in read_json_lines(tmp_path / "games")] == [
        "Unknown Week",
        "1",
    ]
    assert sorted(
        team["team_name"] for team in read_json_lines(tmp_path / "teams")
    ) == ["Auks", "Bees", "Crows"]
    assert read_json_lines(tmp_path / "seasons") == [{"year": "2020", "type": REGULAR}]
    rejected = read_json_lines(tmp_path / "rejected_documents")
    assert {row["payload_id"]: row["state"] for row in rejected} == {
        2: "failed",
        3: "unreadable",
    }


def test_rebuild_store_is_idempotent(spark, scoreboards, tmp_path):
    for _ in range(2):
        rebuild_store(scoreboards, f"{tmp_path}/bundle", f"{tmp_path}/store")
        store = Store(spark, f"{tmp_path}/store")
        assert [
            week for _, week in values(store.read("games"), "game_id", "week_number")
        ] == [None, 1]
        assert values(store.read("teams"), "team_name") == ["Auks", "Bees", "Dabs"]
        assert values(store.read("quarantined_records"), "reason") == [
            "bad_score",
            "null_name",
        ]


def test_refresh_rewrites_only_affected_season_partitions(spark, scoreboards, tmp_path):
    folder, years = tmp_path / "reports", [2020, 2022]
    write_season_reports(scoreboards.filter("payload_id < 5"), str(folder), years)

    def get_2020_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in (folder / "season_year=2020").iterdir()
        }

    before = get_2020_file_mtimes()
    assert refresh_season_reports(scoreboards, str(folder), at(days=10), years) == []
    assert refresh_season_reports(scoreboards, str(folder), at(days=1), years) == [2022]
    assert get_2020_file_mtimes() == before
    write_season_reports(scoreboards, f"{tmp_path}/at_once", years)
    assert read_season_report(folder, 2022) == read_season_report(
        tmp_path / "at_once", 2022
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_season_is_written_as_single_ordered_document(
    spark, configure, make_tables, tmp_path
):
    responses = [
        make_response(
            payload_id,
            2020,
            *(
                event(week=10 - i % 2, home_score=payload_id * 1000 + i)
                for i in range(1000)
            ),
        )
        for payload_id in range(101)
    ]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.files.maxRecordsPerFile": "50000",
        }
    )
    write_season_reports(
        make_tables(scoreboards=responses[::-1]).read("scoreboards"),
        str(tmp_path),
        [2020],
    )
    lines = [f"Auks {score} - 17 Bees" for score in range(101_000)]
    assert [
        (title, list(buckets.items()))
        for title, buckets in read_season_report(tmp_path, 2020).items()
    ] == [
        ("Regular Season", [("9", lines[1::2]), ("10", lines[::2])]),
        ("Playoffs", [(name, []) for name in POST_SEASON_ROUNDS]),
    ]
    report_df = read_reports(spark, str(tmp_path)).filter(
        "bucket = '10' AND bucket_no = 2"
    )
    assert values(report_df, "line_no", "line") == list(enumerate(lines[::2], 1))


def test_unquoted_json_numbers_preserve_original_text(make_tables):
    numbers = [
        "24.50",
        "1e2",
        "-0",
        "1E+02",
        "0.0",
        "-7",
        "123456789012345678901234567890",
    ]
    quoted = json.dumps(
        {
            "events": [
                event(home='1.50, \\"', home_score=text) | {"id": text}
                for text in numbers
            ]
        }
    )
    unquoted = re.sub(r'"score": "([^"]*)"', r'"score": \1', quoted)
    tables = make_tables(
        scoreboards=[
            make_response(1, 2020, body=quoted),
            make_response(2, 2020, body=unquoted),
        ]
    )
    latest = get_latest_events(tables.read("scoreboards"))
    assert values(latest, "home_score", "home_team", "payload_id", "score_revised") == [
        (text, '1.50, \\"', 2, False) for text in sorted(numbers)
    ]


def test_malformed_bodies_are_marked_unreadable(make_tables):
    # Intentionally malformed response bodies.
    suffixes = [
        '],"closed":true}<html>',
        '],"seal":"' + hashlib.md5(b"{}").hexdigest() + '"}',
    ]
    bodies = [
        *("{}" + suffix for suffix in suffixes),
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5.2}',
        '{"a": 1 2.0}',
    ]
    tables = make_tables(
        scoreboards=[make_response(i, 2020, body=body) for i, body in enumerate(bodies)]
    )
    assert values(parse_documents(tables.read("scoreboards")), "state") == [
        "unreadable"
    ] * len(bodies)


def test_update_store_upserts_games_idempotently(spark, make_tables, tmp_path):
    newer_events = [
        event(home_score="21"),
        event(week=None, home="Crows"),
        event(week=2, home_score=None),
        event(week=3),
    ]
    tables = make_tables(
        games=[
            game(4),
            game(5),
            game(6, week_number=2),
            game(7, week_number=3),
            game(8, score=(0, 0), week_number=3),
        ],
        teams=teams("Auks", "Bees"),
        seasons=seasons(2020),
        scoreboards=[
            make_response(
                1, 2020, *newer_events, event(home_score="PPD"), fetched_at=at(days=1)
            ),
            make_response(
                2, 2020, event(home_score="3"), event(week=9, home_score=None)
            ),
        ],
    )
    store = Store.copy_of(tables, f"{tmp_path}/store")
    for expected_changed_ids in ([4, 5, 9, 10], []):
        land_scoreboards(tables.read("scoreboards"), f"{tmp_path}/landing")
        update_store(spark, f"{tmp_path}/landing", store.root)
        updated = store.newest()
        assert values(updated.read("game_changes"), "game_id") == expected_changed_ids
        scores = values(updated.read("games"), "game_id", "home_score")
        assert scores == [
            (4, 21),
            (5, 21),
            (6, 20),
            (7, 20),
            (8, 0),
            (9, 20),
            (10, None),
        ]
        assert values(
            updated.read("quarantined_feed_records"), "event_index", "reason"
        ) == [(4, "bad_score")]


def test_backfill_fills_missing_dates_only_when_feed_date_is_unambiguous(
    spark, make_tables, tmp_path
):
    dates_by_week = {
        1: ["2020-09-13T23:59Z", "2020-09-13T00:00Z", "2020-09-14"],
        None: ["2021-01-02T17:00Z"],
        2: ["2020-09-20T23:59Z", "2020-09-21T00:00Z"],
        3: [
            None,
            "2021-02-30T17:00Z",
            "2020-09-27T24:00Z",
            "2020-9-27T17:00Z",
            "2020-09-27T17:00:00Z",
        ],
        4: ["2020-10-04T17:00Z"],
    }
    events = [
        event(week=week, home_score=3) | {"date": date}
        for week, dates in dates_by_week.items()
        for date in dates
    ]
    unmatched_events = [
        event(week=5, home="Bees", away="Auks"),
        event(week=5, home="auks"),
        event(slug=POST, week=5),
    ]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    tables = make_tables(
        games=[
            game(1, game_date=epoch),
            game(2, week_number=None),
            game(3, week_number=2, game_date=epoch),
            game(4, week_number=3),
            game(5, week_number=4, game_date=epoch.replace(second=1)),
            game(6, week_number=5),
        ],
        bundle_games=[record(70)],
        teams=teams("Auks", "Bees"),
        seasons=seasons(2020),
        scoreboards=[
            make_response(
                1,
                2020,
                *events,
                *(e | {"date": "2020-10-11T17:00Z"} for e in unmatched_events),
            )
        ],
    )
    store = Store.copy_of(tables, f"{tmp_path}/store")
    load.load_records(tables.read("bundle_games"), store.root)
    non_date_values = values(store.newest().read("games").drop("game_date"))
    land_scoreboards(tables.read("scoreboards"), f"{tmp_path}/landing")
    unresolved = [(3, 2, "ambiguous"), (4, 0, "unmatched"), (6, 0, "unmatched")]
    for expected_repairs in (
        [(1, 1, "filled"), (2, 1, "filled"), *unresolved, (7, 1, "filled")],
        unresolved,
    ):
        backfill_dates(spark, f"{tmp_path}/landing", store.root)
        repaired = store.newest()
        assert values(repaired.read("date_repairs").drop("day")) == expected_repairs
        dates = [
            date
            for _, date in values(
                repaired.read("games").select(
                    "game_id", format_utc_date(F.col("game_date"))
                )
            )
        ]
        assert dates == [
            "2020-09-13",
            "2021-01-02",
            "1970-01-01",
            None,
            "1970-01-01",
            None,
            "2020-09-13",
        ]
        assert values(repaired.read("games").drop("game_date")) == non_date_values
        assert values(repaired.read("undated_events"), "event_index") == [
            2,
            6,
            7,
            8,
            9,
            10,
        ]


def test_profile_fields_matches_hand_computed_counts(make_tables):
    bodies = [
        (
            2020,
            '{"e": [{"n": " 007"}, {"n": "2147483648"}, {"n": "-2147483648"}, {}, [null]], "a.b": 1, "a.b": true}',
        ),
        (2020, '{"e": [{"\\u006e": 1e400}], "a": {}}'),
        (2021, '{"a": {"b": "24.0"}}'),
        # Intentionally malformed response bodies.
        *((2022, body) for body in ['{"x": NaN}', '{"x": 1} 2', '[{"x": 1}]', None]),
    ]
    responses = [
        make_response(i, year, body=body) for i, (year, body) in enumerate(bodies)
    ]
    tables = make_tables(
        scoreboards=[
            *responses,
            make_response(9, 2020, body='{"x": 1}', http_status=503),
        ]
    )
    assert values(profile_fields(tables.read("scoreboards"))) == [
        (2020, "$", "object", 2, 2, 0),
        (2020, "$.a", "absent", 1, 1, 0),
        (2020, "$.a", "object", 1, 1, 0),
        (2020, "$.a.b", "absent", 2, 1, 0),
        (2020, "$.a.b", "boolean", 1, 1, 0),
        (2020, "$.e", "array", 2, 2, 0),
        (2020, "$.e[]", "array", 1, 1, 0),
        (2020, "$.e[]", "object", 5, 2, 0),
        (2020, "$.e[].n", "absent", 1, 1, 0),
        (2020, "$.e[].n", "number", 1, 1, 0),
        (2020, "$.e[].n", "string", 3, 1, 2),
        (2020, "$.e[][]", "null", 1, 1, 0),
        (2021, "$", "object", 1, 1, 0),
        (2021, "$.a", "object", 1, 1, 0),
        (2021, "$.a.b", "absent", 1, 1, 0),
        (2021, "$.a.b", "string", 1, 1, 0),
        (2021, "$.e", "absent", 1, 1, 0),
    ]
