"""Command-line interface with one subcommand per job."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridledger import schemas
from gridledger.domain import EXTRACTED_SEASONS, REPORTED_SEASONS, Bundles, StarSchema
from gridledger.operators import franchises, scorelines
from gridledger.operators.constraints import verify_store
from gridledger.plans import (
    extract,
    load,
    maintenance,
    publish,
    rebuild,
    reports,
    restore,
    summaries,
    sync,
    update,
)
from gridledger.queries import discover_queries
from gridledger.session import build_session
from gridledger.sources.bundles import read_bundles, read_documents
from gridledger.sources.database import Database
from gridledger.sources.landing import read_landing
from gridledger.sources.scratch import materialize
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables, default_aliases
from gridledger.streaming import ingest, live
from gridledger.streaming import scorelines as live_scorelines
from gridledger.streaming.inbox import run_available_now, read_inbox

Options = argparse.Namespace
Handler = Callable[[SparkSession, Options], DataFrame | None]

# Streaming job name -> (inbox table name, job function, required static input).
_STREAMS: dict[str, tuple[str, Callable[..., DataStreamWriter], str | None]] = {
    "extract": ("scoreboards", ingest.extract_records, None),
    "load": ("bundle_games", ingest.load_records, None),
    "finals": ("score_polls", ingest.load_finals, None),
    "counts": ("games", live_scorelines.count_scorelines, None),
    "alerts": ("score_polls", live_scorelines.alert_new_scorelines, "history"),
    "traffic": ("score_lookups", live_scorelines.count_lookup_traffic, "history"),
    "scores": ("score_polls", live.keep_latest_scores, None),
    "standings": ("score_polls", live.keep_standings, "aliases"),
    "leads": ("score_polls", live.keep_lead_changes, None),
    "sessions": ("score_polls", live.keep_polling_sessions, None),
}
_FRANCHISE_VIEWS = {
    "card": franchises.summary,
    "seasons": franchises.season_series,
    "playoffs": franchises.playoff_record,
    "games": franchises.games_of,
}


def season_range(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def score(text: str) -> int:
    if int(text) < 0:
        raise ValueError(text)
    return int(text)


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "documents": {
        "help": "folder of saved scoreboard documents, under calendar_year=<year>/"
    },
    "landing": {"help": "landing area of feed responses"},
    "bundle": {"help": "bundle folder"},
    "dump": {
        "help": "folder of dump_games, dump_teams and dump_seasons as <table>.parquet"
    },
    "store": {"help": "store folder"},
    "tables": {"help": "store folder, or folder of <table>.parquet"},
    "folder": {"help": "output folder"},
    "inbox": {"help": "folder in which Parquet files land"},
    "staged": {"help": "Parquet table of staged games"},
    "removals": {"help": "Parquet table of removal requests"},
    "url": {
        "help": "JDBC URL; GRIDLEDGER_DB_USER and GRIDLEDGER_DB_PASSWORD hold the login"
    },
    "home_score": {"type": score},
    "away_score": {"type": score},
    "first_kept_year": {"type": int},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(_STREAMS)},
    "--seasons": {"type": season_range, "metavar": "FIRST[-LAST]"},
    "--since": {
        "type": instant,
        "help": "rewrite only what fetches from this time on (UTC) can affect",
    },
    "--era-aware": {
        "action": "store_true",
        "help": "file weeks 4 and 5 by the order of the bowls in that era",
    },
    "--document": {
        "action": "store_true",
        "help": "read the form with one JSON document per bundle",
    },
    "--waves": {
        "type": int,
        "help": "load resumably in this many waves, passing over bundles already loaded",
    },
    "--buckets": {"type": int, "help": "by default, one per shuffle partition"},
    "--create": {"action": "store_true", "help": "create the tables first"},
    "--aliases": {
        "help": "Parquet table of (old_name, new_name); by default the tables' own"
    },
    "--name": {"help": "only this franchise"},
    "--view": {"choices": list(_FRANCHISE_VIEWS), "default": "card"},
    "--history": {"help": "store or tables with the games played so far"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every INTERVAL such as '1 minute'",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}
_RESULT = ("--output", "--rows")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("land", "documents", "landing")
def _land(spark: SparkSession, options: Options) -> None:
    """Add saved scoreboard documents to a landing area."""
    extract.land_documents(spark, options.documents, options.landing)


@_command("extract", "landing", "bundle", "--seasons")
def _extract(spark: SparkSession, options: Options) -> None:
    """Extract games, teams and seasons from the feed into a bundle."""
    extract.extract_landing(
        spark, options.landing, options.bundle, options.seasons or EXTRACTED_SEASONS
    )


@_command("report", "landing", "folder", "--seasons", "--since", "--era-aware")
def _report(spark: SparkSession, options: Options) -> None:
    """Write or refresh the season reports."""
    scoreboards = read_landing(spark, options.landing)
    years = options.seasons or REPORTED_SEASONS
    if options.since:
        reports.refresh_season_reports(
            scoreboards,
            options.folder,
            options.since,
            years,
            era_aware=options.era_aware,
        )
    else:
        reports.write_season_reports(
            scoreboards, options.folder, years, era_aware=options.era_aware
        )


@_command("reset", "store")
def _reset(spark: SparkSession, options: Options) -> None:
    """Create an empty store, or empty an existing one."""
    rebuild.reset_store(spark, options.store)


@_command("adopt", "tables", "store")
def _adopt(spark: SparkSession, options: Options) -> None:
    """Start a store from existing tables, which are read in place."""
    Store.copy_of(Tables(spark, options.tables), options.store)


@_command("load", "bundle", "store", "--document", "--waves", *_RESULT)
def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load bundles into the store and show the outcome of each, failures first."""
    bundles = _load_input_bundles(spark, options)
    if options.waves:
        load.resume_load(bundles, options.store, options.waves)
    else:
        load.load_bundles(bundles, options.store)
    return load.build_load_report(spark, options.store).orderBy(
        "status", "bundle_id", ascending=[False, True]
    )


@_command("load-records", "bundle", "store", "--document", *_RESULT)
def _load_records(spark: SparkSession, options: Options) -> DataFrame:
    """Load a bundle's games one by one, and show how many records the quarantine holds for each reason."""
    load.load_records(_load_input_bundles(spark, options).games, options.store)
    return (
        Store(spark, options.store)
        .read("quarantined_records")
        .groupBy("reason")
        .count()
    )


@_command("rebuild", "landing", "bundle", "store", "--seasons")
def _rebuild(spark: SparkSession, options: Options) -> None:
    """Reset the store and refill it from the feed."""
    scoreboards = read_landing(spark, options.landing)
    rebuild.rebuild_store(
        scoreboards, options.bundle, options.store, options.seasons or EXTRACTED_SEASONS
    )


@_command("update", "landing", "store", "--seasons")
def _update(spark: SparkSession, options: Options) -> None:
    """Add the feed's missing games to the store and correct revised scores."""
    update.update_store(
        spark, options.landing, options.store, options.seasons or EXTRACTED_SEASONS
    )


@_command("backfill-dates", "landing", "store", "--seasons", *_RESULT)
def _backfill_dates(spark: SparkSession, options: Options) -> DataFrame:
    """Give undated games their day from the feed, and show how many were filled, unmatched or ambiguous."""
    update.backfill_dates(
        spark, options.landing, options.store, options.seasons or EXTRACTED_SEASONS
    )
    return Store(spark, options.store).read("date_repairs").groupBy("outcome").count()


@_command("restore", "dump", "store")
def _restore(spark: SparkSession, options: Options) -> None:
    """Restore the store from an unchecked backup, setting aside the rows that break a constraint."""
    restore.restore_store(spark, options.dump, options.store)


@_command("consolidate", "store")
def _consolidate(spark: SparkSession, options: Options) -> None:
    """Merge teams stored under several spellings, and remove double-loaded games."""
    maintenance.consolidate_store(spark, options.store)


@_command("init-aliases", "tables")
def _init_aliases(spark: SparkSession, options: Options) -> None:
    """Start an alias list beside the tables, with a few well-known renames."""
    default_aliases(spark).coalesce(1).write.parquet(
        f"{options.tables}/team_aliases.parquet"
    )


@_command("merge", "staged", "store")
def _merge(spark: SparkSession, options: Options) -> None:
    """Merge corrections and late games into the store."""
    maintenance.merge_staged_games(
        spark.read.schema(schemas.STAGED_GAMES).parquet(options.staged), options.store
    )


@_command("remove", "removals", "store")
def _remove(spark: SparkSession, options: Options) -> None:
    """Remove teams and seasons from the store, with all their games."""
    maintenance.remove_teams_and_seasons(
        spark.read.schema(schemas.REMOVALS).parquet(options.removals), options.store
    )


@_command("retire", "store", "first_kept_year")
def _retire(spark: SparkSession, options: Options) -> None:
    """Remove all seasons before a year from the store, with their games."""
    maintenance.delete_seasons_before(spark, options.store, options.first_kept_year)


@_command("summarize", "store")
def _summarize(spark: SparkSession, options: Options) -> None:
    """Save the scoreline counts and the double-load filter in the store."""
    summaries.initialize_scoreline_counts(spark, options.store)
    summaries.save_game_filter(spark, options.store)


@_command("screen", "bundle", "store", *_RESULT)
def _screen(spark: SparkSession, options: Options) -> DataFrame:
    """Show the games of a bundle that the saved filter takes for stored."""
    records = read_bundles(spark, options.bundle).games
    return summaries.flag_possible_duplicates(records, options.store).filter(
        "maybe_stored"
    )


@_command("compact", "store")
def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small parts that many loads leave in the store, and lay out adopted games."""
    maintenance.compact_store(spark, options.store)


@_command("verify", "tables")
def _verify(spark: SparkSession, options: Options) -> None:
    """Fail if any stored row breaks a constraint."""
    verify_store(_read_star_schema(spark, options))


@_command("publish", "tables", "folder")
def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the games with their names, one folder per season."""
    publish.publish_games(_read_star_schema(spark, options), options.folder)


@_command("bucket", "tables", "folder", "--buckets")
def _bucket(spark: SparkSession, options: Options) -> None:
    """Copy the tables with their games bucketed by home team, for queries on teams too many to broadcast."""
    publish.publish_bucketed(
        Tables(spark, options.tables), options.folder, options.buckets
    )


@_command("export", "tables", "bundle")
def _export(spark: SparkSession, options: Options) -> None:
    """Export the store as a bundle."""
    publish.export_bundle(_read_star_schema(spark, options), options.bundle)


@_command("pull", "url", "store")
def _pull(spark: SparkSession, options: Options) -> None:
    """Copy a relational database into the store."""
    sync.pull_from_database(_get_database(spark, options), options.store)


@_command("push", "tables", "url", "--create")
def _push(spark: SparkSession, options: Options) -> None:
    """Add the stored rows that a relational database lacks, in one transaction."""
    database = _get_database(spark, options)
    if options.create:
        database.create_tables()
    sync.push_to_database(_read_star_schema(spark, options), database)


@_command("find", "tables", "home_score", "away_score", *_RESULT)
def _find(spark: SparkSession, options: Options) -> DataFrame:
    """Show the games that ended with a score. No rows means that it has never happened."""
    return scorelines.find_games(
        _read_star_schema(spark, options), options.home_score, options.away_score
    ).orderBy("game_id")


@_command("franchise", "tables", "--name", "--view", "--aliases", *_RESULT)
def _franchise(spark: SparkSession, options: Options) -> DataFrame:
    """Show the card, the seasons or the playoff record of one franchise or of all, or the games of one."""
    if options.view == "games" and options.name is None:
        raise SystemExit("the games view needs --name")
    view = _FRANCHISE_VIEWS[options.view](
        _read_star_schema(spark, options), _read_aliases(spark, options), options.name
    )
    return view.orderBy(*view.columns[:2])


@_command("query", "query", "tables", *_RESULT)
def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query."""
    return discover_queries()[options.query](spark, options.tables)


@_command("stream", "job", "inbox", "folder", "--history", "--aliases", "--every")
def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over what has landed in an inbox."""
    table, job, required_input = _STREAMS[options.job]
    static_inputs = (
        [
            {"history": _read_scoreline_history, "aliases": _read_aliases}[
                required_input
            ](spark, options)
        ]
        if required_input
        else []
    )
    writer = job(
        read_inbox(spark, options.inbox, schemas.SCHEMAS_BY_TABLE[table]),
        *static_inputs,
        options.folder,
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _read_star_schema(spark: SparkSession, options: Options) -> StarSchema:
    return Tables(spark, options.tables).star()


def _load_input_bundles(spark: SparkSession, options: Options) -> Bundles:
    return (read_documents if options.document else read_bundles)(spark, options.bundle)


def _read_aliases(spark: SparkSession, options: Options) -> DataFrame:
    if options.aliases:
        return spark.read.schema(schemas.TEAM_ALIASES).parquet(options.aliases)
    if "tables" not in options:
        raise SystemExit(f"the {options.job} job needs --aliases")
    return Tables(spark, options.tables).aliases()


def _read_scoreline_history(spark: SparkSession, options: Options) -> DataFrame:
    if not options.history:
        raise SystemExit(f"the {options.job} job needs --history")
    return materialize(
        scorelines.get_seen_scorelines(Tables(spark, options.history).read("games"))
    )


def _get_database(spark: SparkSession, options: Options) -> Database:
    credentials = {
        key: os.environ.get(f"GRIDLEDGER_DB_{key.upper()}")
        for key in ("user", "password")
    }
    return Database(
        spark, options.url, {key: value for key, value in credentials.items() if value}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridledger", description="Collect, store and analyse football results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    result = options.handler(spark or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
