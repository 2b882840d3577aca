"""Helpers for building input rows. All teams and results in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger import schemas

REGULAR, POST = "regular-season", "post-season"
START_TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(minutes: float = 0, days: int = 0) -> datetime:
    return START_TIME + timedelta(minutes=minutes, days=days)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as Parquet using the table's schema. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name in schemas.SCHEMAS_BY_TABLE:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort rows, nulls first. Return scalars if one column is requested, otherwise tuples."""
    rows = sorted(
        (tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def teams(*names: str) -> list[dict]:
    return [
        {"team_id": team_id, "team_name": name} for team_id, name in enumerate(names, 1)
    ]


def season_id(year: int, season_type: str = REGULAR) -> int:
    """Return an ID in reverse chronological order, so tests catch code that sorts seasons by ID."""
    return 2 * (3000 - year) - (season_type == POST)


def seasons(*years: int) -> list[dict]:
    return [
        {
            "season_id": season_id(year, season_type),
            "season_year": year,
            "season_type": season_type,
        }
        for year in years
        for season_type in (REGULAR, POST)
    ]


def aliases(renames: dict[str, str]) -> list[dict]:
    return [{"old_name": old, "new_name": new} for old, new in renames.items()]


def game(game_id, home=1, away=2, score=(20, 17), year=2020, **other) -> dict:
    return {
        "game_id": game_id,
        "season_id": season_id(year),
        "home_team_id": home,
        "away_team_id": away,
        "home_score": score[0],
        "away_score": score[1],
        "week_number": 1,
        "round_name": "Regular Season",
        **other,
    }


def record(record_id, bundle_id=1, home="Auks", away="Bees", **other) -> dict:
    return {
        "record_id": record_id,
        "bundle_id": bundle_id,
        "season_year": "2020",
        "season_type": REGULAR,
        "home_team": home,
        "away_team": away,
        "home_score": "20",
        "away_score": "17",
        "week_number": "1",
        "round_type": "Regular Season",
        **other,
    }


def event(
    year=2020,
    slug=REGULAR,
    week=1,
    home="Auks",
    home_score="20",
    away_score="17",
    away="Bees",
    *notes,
) -> dict:
    """Build a feed event. Notes use the format `type:headline`; the week field is omitted if `week` is None."""
    competition = {
        "competitors": [
            {"team": {"displayName": home}, "score": home_score},
            {"team": {"displayName": away}, "score": away_score},
        ],
        "notes": [dict(zip(("type", "headline"), note.split(":"))) for note in notes],
    }
    week_field = {} if week is None else {"week": {"number": week}}
    return {
        "season": {"year": year, "slug": slug},
        **week_field,
        "competitions": [competition],
    }


def make_response(payload_id, calendar_year, *events, **other) -> dict:
    body = json.dumps({"events": events})
    return {
        "payload_id": payload_id,
        "calendar_year": calendar_year,
        "fetched_at": at(),
        "http_status": 200,
        "body": body,
        **other,
    }


def poll(poll_id, minute, score, event_id=1, home="Auks", away="Bees", **other) -> dict:
    return {
        "poll_id": poll_id,
        "event_id": event_id,
        "polled_at": at(minute),
        "arrived_at": at(minute),
        "season_year": 2025,
        "season_type": REGULAR,
        "competitors": [
            {"team_name": team, "score": str(points)}
            for team, points in zip((home, away), score)
        ],
        "completed": False,
        **other,
    }
