"""Read and write bundles in two JSON formats.

The folder format stores JSON Lines under `games/`, `teams/` and `seasons/`. The document format is
one indented JSON file per bundle, for exchange with tools that expect a single file. Both scale to
any size: a document is sorted in parallel on write, and read in parallel regardless of formatting.
"""

import hashlib
import posixpath
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.domain import RECORD_VALUE_COLUMNS, SEASON_KEY, Bundles
from gridledger.operators.joins import attach
from gridledger.operators.sequences import RunningSum, with_running_aggregates
from gridledger.session import run_concurrently
from gridledger.sources.json_documents import (
    encode_json_string,
    encode_json_value,
    write_partitioned_documents,
)
from gridledger.sources.json_splits import read_in_pieces
from gridledger.sources.scratch import materialize, scratch_scope

_GAME_FIELDS = [*RECORD_VALUE_COLUMNS, "game_date"]
# Documents from other tools may use these shorter keys.
_JSON_KEY_BY_COLUMN = {"week_number": "week", "game_date": "date"}
_DOCUMENT_SCHEMA = f"""
    bundle_id bigint,
    teams array<string>,
    seasons array<struct<year string, type string>>,
    games array<struct<{schemas.RECORD}, week string, date string>>"""


def write_bundles(bundles: Bundles, folder: str) -> None:
    """Overwrite the three collections under `folder`, leaving its other contents untouched."""
    collections = {
        "games": bundles.games,
        "teams": bundles.teams,
        "seasons": bundles.seasons.withColumnsRenamed(
            {"season_year": "year", "season_type": "type"}
        ),
    }
    writes = [
        partial(df.write.json, f"{folder}/{name}", mode="overwrite")
        for name, df in collections.items()
    ]
    run_concurrently(bundles.games.sparkSession, writes)


def read_bundles(spark: SparkSession, folder: str) -> Bundles:
    """Read the folder format. A missing `bundle_id` defaults to a hash of Spark's unique part file names."""
    games = _read_collection(spark, f"{folder}/games", schemas.BUNDLE_GAMES)
    teams = _read_collection(spark, f"{folder}/teams", schemas.BUNDLE_TEAMS)
    seasons = _read_collection(
        spark, f"{folder}/seasons", "bundle_id bigint, year string, type string"
    )
    file_names = " ".join(
        sorted(posixpath.basename(path) for path in games.inputFiles())
    )
    bundle_id = int.from_bytes(hashlib.sha256(file_names.encode()).digest()[:7])
    return with_default_ids(
        Bundles(games, teams, seasons.toDF("bundle_id", *SEASON_KEY)), bundle_id
    )


def with_default_ids(bundles: Bundles, default_bundle_id: int | None) -> Bundles:
    """Fill in a missing `bundle_id` with the default, and a game's missing `record_id` with an increasing id."""

    def fill_missing(df: DataFrame, name: str, default: Column) -> DataFrame:
        return df.withColumn(
            name, F.coalesce(name, default) if name in df.columns else default
        )

    games = fill_missing(bundles.games, "record_id", F.monotonically_increasing_id())
    default_id = F.lit(default_bundle_id).cast("bigint")
    return Bundles(
        *(
            fill_missing(df, "bundle_id", default_id)
            for df in (games, bundles.teams, bundles.seasons)
        )
    )


def read_extracted_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read the games written by the extract job, with the columns that identify each source feed event."""
    return _read_collection(
        spark,
        f"{folder}/games",
        f"{schemas.BUNDLE_GAMES}, payload_id bigint, event_index int",
    )


@scratch_scope()
def write_documents(bundles: Bundles, folder: str) -> None:
    """Write the document format to a new folder, each bundle under `document=<bundle_id>/`."""
    season = F.expr("struct(season_year AS year, season_type AS type)")
    array_specs = [
        (bundles.teams, F.lit(0), encode_json_string(F.col("team_name"))),
        (bundles.seasons, F.lit(0), encode_json_value(season)),
        (bundles.games, F.col("record_id"), _game_to_json()),
    ]
    item_dfs = (
        df.select(
            "bundle_id",
            F.lit(array_index),
            sort_key,
            F.concat(F.lit("    "), item_json),
        )
        for array_index, (df, sort_key, item_json) in enumerate(array_specs)
    )
    items = reduce(DataFrame.union, item_dfs).toDF(
        "document", "array_no", "place", "json"
    )
    delimiters_expr = r"""stack(3, 0, '{\n  "bundle_id": ' || nvl(string(document), 'null') || ',\n  "teams": [', '  ],',
                          1, '  "seasons": [', '  ],',
                          2, '  "games": [', '  ]\n}') AS (array_no, opening, closing)"""
    write_partitioned_documents(
        items.select("document").distinct().selectExpr("*", delimiters_expr),
        items,
        "document",
        folder,
    )


def read_documents(spark: SparkSession, path: str) -> Bundles:
    """Read one bundle document, or a folder of them. A missing `bundle_id` defaults to the file id.

    A game's `record_id` is its index within its document. Games also include the lengths of the
    document's other two arrays as `listed_teams` and `listed_seasons`.
    """
    pieces = read_in_pieces(spark, path, _DOCUMENT_SCHEMA).select(
        "file_id", "piece_no", "piece.*"
    )
    documents = pieces.drop("bundle_id").join(
        _compute_bundle_offsets(pieces), ["file_id", "piece_no"]
    )
    field_exprs = (
        (
            f"nvl(game.{name}, game.{_JSON_KEY_BY_COLUMN[name]}) AS {name}"
            if name in _JSON_KEY_BY_COLUMN
            else f"game.{name}"
        )
        for name in _GAME_FIELDS
    )
    games = documents.selectExpr("*", "posexplode(games) AS (place, game)").selectExpr(
        "games_before + place AS record_id",
        "bundle_id",
        *field_exprs,
        "listed_teams",
        "listed_seasons",
    )
    return Bundles(
        games=games,
        teams=documents.selectExpr("bundle_id", "explode(teams) AS team_name"),
        seasons=documents.selectExpr(
            "bundle_id", "inline(seasons) AS (season_year, season_type)"
        ),
    )


def _compute_bundle_offsets(pieces: DataFrame) -> DataFrame:
    """Compute the number of games preceding each piece, along with its bundle's id and team and season counts."""
    size_exprs = (
        f"nvl(array_size({name}), 0) AS {name}"
        for name in ("teams", "seasons", "games")
    )
    array_sizes = materialize(
        pieces.selectExpr("file_id", "piece_no", "bundle_id", *size_exprs)
    )
    bundle_totals = array_sizes.groupBy("file_id").agg(
        F.expr("nvl(max(bundle_id), file_id) AS bundle_id"),
        F.expr("int(sum(teams)) AS listed_teams"),
        F.expr("int(sum(seasons)) AS listed_seasons"),
    )
    game_counts = array_sizes.select("file_id", "piece_no", "games")
    offsets = with_running_aggregates(
        game_counts, ["file_id"], ["piece_no"], games_before=RunningSum("games")
    ).drop("games")
    return materialize(attach(offsets, bundle_totals, ["file_id"]))


def _game_to_json() -> Column:
    """Serialize a game to JSON, writing a plain numeric week as a number and omitting a null date."""
    values = {name: encode_json_string(F.col(name)) for name in _GAME_FIELDS}
    week = F.col("week_number")
    values["week_number"] = F.when(week.rlike(r"\A[1-9][0-9]?\z"), week).otherwise(
        values["week_number"]
    )
    values["game_date"] = F.when(F.isnotnull("game_date"), values["game_date"])
    members = (F.concat(F.lit(f'"{name}": '), value) for name, value in values.items())
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def _read_collection(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
