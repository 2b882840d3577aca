import json

import pytest

from gridledger.cli import main
from gridledger.sources.database import trial_database
from gridledger.sources.snapshots import Snapshot
from gridledger.streaming.scorelines import ALERTS
from tests.rows import POST, at, event, game, poll, seasons, teams, values


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a function that runs a CLI command and returns its stdout. `@name` expands to `tmp_path/name`."""

    def run_command(command_line: str, *extra_args: str) -> str:
        main([*command_line.replace("@", f"{tmp_path}/").split(), *extra_args], spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_saved_documents_to_query_results(run, tmp_path):
    for year, feed_event in [
        (2022, event(2022, home="San Diego Chargers")),
        (2023, event(2022, POST, 5, home_score=31)),
    ]:
        partition_dir = tmp_path / "saved" / f"calendar_year={year}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "scoreboard.json").write_text(
            json.dumps({"events": [feed_event]}, indent=2)
        )
    run("land @saved @landing")
    run("land @saved @landing")
    run("extract @landing @bundle --seasons 2020-2024")
    run("reset @store")
    assert "committed" in run("load @bundle @store --waves 2")
    run("verify @store")
    assert "2022: San Diego Chargers 20 - 17 Bees" in run("find @store 20 17")
    with pytest.raises(FileNotFoundError, match="team_aliases"):
        run("franchise @store")
    run("init-aliases @store")
    assert "|Auks     |2 " in run("franchise @store --view games --name Auks")
    assert "|Los Angeles Chargers|1 " in run(
        "franchise @store --name", "Los Angeles Chargers"
    )
    assert "|Los Angeles Chargers|" in run("query franchise_season_series @store")
    run("summarize @store")
    assert run("screen @bundle @store").count("true") == 2
    run("rebuild @landing @bundle @store")
    assert "31 - 17: 1 occurrences" in run("query top_scorelines @store")
    run("load-records @bundle @store")
    assert run("find @store 31 17").count("2022: Auks 31 - 17 Bees") == 2
    run("consolidate @store")
    run("update @landing @store")
    assert run("find @store 31 17").count("2022: Auks 31 - 17 Bees") == 1
    assert "|unmatched|2 " in run("backfill-dates @landing @store")
    run("bucket @store @bucketed --buckets 3")
    run("retire @store 2023")
    assert (
        "Auks" in run("find @bucketed 31 17"),
        "Auks" in run("find @store 31 17"),
    ) == (True, False)
    run("report @landing @reports --seasons 2022 --era-aware --since 2000-01-01")
    (report,) = tmp_path.glob("reports/*/*.json")
    assert json.loads(report.read_text())["Playoffs"]["Super Bowl"] == [
        "Auks 31 - 17 Bees"
    ]


@pytest.mark.parametrize(
    "line",
    ["find @store 3 -1", "extract @in @out --seasons 2024-2020", "query none @store"],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_store_maintenance_and_migration(spark, run, make_tables, tmp_path):
    tables = make_tables(
        games=[game(1), game(2, away=3)],
        teams=teams("Auks", "Bees", "Crows"),
        seasons=seasons(2020),
        staged_games=[game(1, score=(9, 6), stage_id=1, changed_at=at())],
        removals=[{"removal_id": 1, "team_id": 3}],
    )
    run(f"adopt {tables.folder} @first")
    run(f"merge {tables.folder}/staged_games.parquet @first")
    run(f"remove {tables.folder}/removals.parquet @first")
    run("compact @first")
    with trial_database(spark) as database:
        run(f"push @first {database.url} --create")
        run(f"pull {database.url} @second")
    run("export @second @bundle")
    run("load @bundle @third")
    run("publish @third @published")
    run("find @third 9 6 --output @found")
    assert values(spark.read.parquet(f"{tmp_path}/found"), "line") == [
        "2020: Auks 9 - 6 Bees"
    ]
    assert spark.read.parquet(f"{tmp_path}/published/enriched_games").count() == 1


def test_alerts_stream_requires_and_uses_history(spark, run, make_tables, tmp_path):
    completed_polls = [
        poll(1, 0, (20, 17), completed=True),
        poll(2, 0, (4, 4), event_id=2, completed=True),
    ]
    tables = make_tables(games=[game(1)], score_polls=completed_polls)
    tables.read("score_polls").write.parquet(f"{tmp_path}/inbox")
    with pytest.raises(SystemExit, match="--history"):
        run("stream alerts @inbox @alerts")
    run(f"stream alerts @inbox @alerts --history {tables.folder}")
    assert values(
        ALERTS.read(Snapshot(spark, f"{tmp_path}/alerts")), "home_score", "event_id"
    ) == [(4, 2)]
