"""Validate incoming records and assign ids to the rows that a load adds to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    GAME_VALUE_COLUMNS,
    RECORD_VALUE_COLUMNS,
    SEASON_KEY,
    SEASON_TYPES,
    Bundles,
    StarSchema,
)
from gridledger.functions.labels import first_matching_label
from gridledger.functions.rounds import normalize_round_name
from gridledger.operators.bundles import (
    RECORD_RULES,
    count_violations,
    parse_records,
    parse_seasons,
)
from gridledger.operators.enrich import SIDES
from gridledger.operators.joins import attach, is_bucketed_by, join_bucketed
from gridledger.operators.sequences import assign_ids

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"
LOAD_ORDER = ["bundle_id", "record_id"]

_MISSING_FLAGS = ["season_missing", "home_missing", "away_missing"]


def validate_bundle_games(bundles: Bundles, star: StarSchema) -> DataFrame:
    """Parse games, flag unresolved season and team references, and mark flagged games as `skipped`.

    A reference resolves if it exists in the store, in which case its id is added, or if the game's own bundle lists it.
    Nulls never resolve.
    """
    games = parse_records(bundles.games)
    for side in SIDES:
        bundle_teams = bundles.teams.withColumnRenamed("team_name", f"{side}_team")
        games = _flag_missing(
            games, f"{side}_missing", _get_team_ids(star, side), bundle_teams
        )
    games = _flag_missing(
        games, "season_missing", _get_season_ids(star), parse_seasons(bundles.seasons)
    )
    return games.selectExpr("*", f"{' OR '.join(_MISSING_FLAGS)} AS skipped")


def skipped_games(validated_games: DataFrame) -> DataFrame:
    """Return the games that `validate_bundle_games` marked as skipped, with their missing-reference flags."""
    return validated_games.filter("skipped").select(
        "record_id", "bundle_id", *_MISSING_FLAGS
    )


def compute_bundle_outcomes(bundles: Bundles, validated_games: DataFrame) -> DataFrame:
    """Return each bundle's `status`, the violated rules (`faults`) that roll it back, and its read and skipped counts.

    A skipped game is never stored, so only its year, which is needed for the lookup, has to be valid.
    """
    rules = {
        rule: F.expr(rule if rule == "bad_year" else f"{rule} AND NOT skipped")
        for rule in RECORD_RULES
    }
    bundle_rows = validated_games.select("bundle_id", "skipped")
    for df in (
        count_violations(bundles, validated_games, rules).select("bundle_id", "rule"),
        bundles.teams.select("bundle_id"),
        bundles.seasons.select("bundle_id"),
    ):
        bundle_rows = bundle_rows.unionByName(df, allowMissingColumns=True)
    return bundle_rows.groupBy("bundle_id").agg(
        F.expr(f"if(count(rule) = 0, '{COMMITTED}', '{ROLLED_BACK}') AS status"),
        F.expr("sort_array(collect_set(rule)) AS faults"),
        F.count("skipped").alias("games_read"),
        F.expr("if(count(rule) = 0, count_if(skipped), 0) AS games_skipped"),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse standalone records, which have no bundle lists, and add a rejection `reason` to invalid ones.

    Rejected records also keep their raw values in `record`.
    """
    normalized = records.withColumns(
        {
            "record": F.struct(*RECORD_VALUE_COLUMNS, "game_date"),
            "round_type": normalize_round_name(F.col("round_type")),
        }
    )
    rejection_rules = {
        "bad_year": F.isnull("season_year"),
        "bad_type": ~F.expr("nvl(season_type, '')").isin(*SEASON_TYPES),
        "null_name": F.expr("home_team IS NULL OR away_team IS NULL"),
        **{rule: F.col(rule) for rule in RECORD_RULES if rule != "bad_year"},
    }
    validated = parse_records(normalized).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    return validated.withColumn(
        "record", F.expr("if(reason IS NULL, NULL, record)")
    ).drop(*RECORD_RULES)


def new_teams(offered: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the distinct names in `offered` that are not in `teams`, with ids above the stored maximum."""
    return _assign_ids_to_new_rows(offered, teams, ["team_name"], "team_id")


def new_seasons(offered: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the distinct (year, type) pairs in `offered` that are not in `seasons`, with ids above the stored maximum."""
    return _assign_ids_to_new_rows(offered, seasons, SEASON_KEY, "season_id")


def with_stored_ids(
    records: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Add the stored `season_id`, `home_team_id` and `away_team_id` to parsed records, dropping unmatched records."""
    resolved = records.join(F.broadcast(seasons), SEASON_KEY)
    for side in SIDES:
        team_ids = teams.selectExpr(
            f"team_name AS {side}_team", f"team_id AS {side}_team_id"
        )
        resolved = _join_ids(resolved, team_ids, [f"{side}_team"], "inner")
    return resolved


def fill_missing_ids(records: DataFrame, star: StarSchema) -> DataFrame:
    """Fill in missing season and team ids on parsed records by looking them up in `star`."""
    for id_lookup in (
        _get_season_ids(star),
        *(_get_team_ids(star, side) for side in SIDES),
    ):
        *keys, id_column = id_lookup.columns
        existing_columns = [id_column] if id_column in records.columns else []
        joined = attach(
            records, id_lookup.withColumnRenamed(id_column, "_found"), keys, "left"
        )
        records = joined.withColumn(
            id_column, F.coalesce(*existing_columns, "_found")
        ).drop("_found")
    return records


def build_game_rows(records: DataFrame, star: StarSchema, max_id: int) -> DataFrame:
    """Build rows for the games table. If there is no `game_id` column, assign ids above `max_id` in load order."""
    if "game_id" not in records.columns:
        records = assign_ids(records, "game_id", LOAD_ORDER, above=max_id)
    return fill_missing_ids(records, star).select(
        "game_id", *GAME_VALUE_COLUMNS, *LOAD_ORDER
    )


def _join_ids(
    records: DataFrame, id_lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    join_fn = join_bucketed if is_bucketed_by(records, keys) else attach
    return join_fn(records, id_lookup.dropna(), keys, how)


def _get_team_ids(star: StarSchema, side: str) -> DataFrame:
    """Map each team name to its lowest id, so duplicate names in imported tables cannot load a record twice."""
    return star.teams.groupBy(F.col("team_name").alias(f"{side}_team")).agg(
        F.min("team_id").alias(f"{side}_team_id")
    )


def _get_season_ids(star: StarSchema) -> DataFrame:
    return F.broadcast(
        star.seasons.groupBy(*SEASON_KEY).agg(F.min("season_id").alias("season_id"))
    )


def _assign_ids_to_new_rows(
    offered: DataFrame, existing: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    new_keys = (
        offered.select(*keys).dropna().distinct().join(existing, keys, "left_anti")
    )
    return assign_ids(new_keys, id_column, keys, above=existing).select(
        id_column, *keys
    )


def _flag_missing(
    games: DataFrame, flag_column: str, stored_ids: DataFrame, bundle_keys: DataFrame
) -> DataFrame:
    *keys, id_column = stored_ids.columns
    # Most bundle keys are already stored. Excluding them usually leaves a table small enough to broadcast.
    new_keys = (
        bundle_keys.selectExpr("bundle_id", *keys, "true AS _listed")
        .dropna()
        .join(stored_ids, keys, "left_anti")
    )
    games = _join_ids(games, stored_ids, keys, "left")
    games = attach(games, new_keys.distinct(), ["bundle_id", *keys], "left")
    return games.withColumn(
        flag_column, F.isnull(id_column) & F.isnull("_listed")
    ).drop("_listed")
