"""Build bundles and validate them against the store's data types and allowed values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    ROUNDS,
    SCORELINE_COLUMNS,
    SEASON_KEY,
    SEASON_TYPES,
    UNKNOWN_DATE,
    UNKNOWN_WEEK,
    Bundles,
    StarSchema,
)
from gridledger.functions.labels import all_matching_labels
from gridledger.functions.parsing import (
    format_utc_date,
    parse_utc_date,
    parse_integer,
    format_week,
)
from gridledger.operators.enrich import enriched_games
from gridledger.operators.extract import get_team_names
from gridledger.operators.feed import FEED_ORDER
from gridledger.operators.sequences import assign_ids

RECORD_RULES = ("bad_year", "bad_score", "bad_week", "bad_date", "bad_round")


def records_to_bundle(records: DataFrame) -> Bundles:
    """Convert extracted records to a bundle, assigning record ids by season and then feed order."""
    games = assign_ids(records, "record_id", ["season_year", *FEED_ORDER]).drop(
        "calendar_year"
    )
    year_text = F.expr("string(season_year)")
    return Bundles(
        games=games.withColumns(
            {"season_year": year_text, "week_number": format_week(F.col("week_number"))}
        ),
        teams=get_team_names(records),
        seasons=records.select(*SEASON_KEY)
        .distinct()
        .withColumn("season_year", year_text),
    )


def star_to_bundle(star: StarSchema) -> Bundles:
    """Convert the star schema to a bundle with only string columns and no ids."""
    games = enriched_games(star).select(
        F.expr("string(season_year) AS season_year"),
        "season_type",
        "home_team",
        "away_team",
        F.expr("string(home_score) AS home_score"),
        F.expr("string(away_score) AS away_score"),
        format_week(F.col("week_number")).alias("week_number"),
        F.col("round_name").alias("round_type"),
        format_utc_date(F.col("game_date")).alias("game_date"),
    )
    seasons = star.seasons.selectExpr(
        "string(season_year) AS season_year", "season_type"
    )
    return Bundles(games, star.teams.select("team_name"), seasons)


def parse_records(records: DataFrame) -> DataFrame:
    """Convert game records to the store's types, and add a flag for each of the `RECORD_RULES`.

    Unparseable values become null. A missing date defaults to the placeholder date.
    """
    raw_values = {name: F.col(name) for name in ("season_year", *SCORELINE_COLUMNS)}
    raw_values["week_number"] = F.expr(f"nullif(week_number, '{UNKNOWN_WEEK}')")
    parsed_values = {
        name: parse_integer(raw_value) for name, raw_value in raw_values.items()
    }
    parsed_values["game_date"] = parse_utc_date(
        F.expr(f"nvl(game_date, '{UNKNOWN_DATE}')")
    )

    def is_unparseable(name: str) -> Column:
        return F.isnotnull(raw_values[name]) & F.isnull(parsed_values[name])

    flags = {
        "bad_year": is_unparseable("season_year"),
        "bad_score": is_unparseable("home_score") | is_unparseable("away_score"),
        "bad_week": is_unparseable("week_number"),
        "bad_date": F.isnull(parsed_values["game_date"]),
        "bad_round": ~F.expr("nvl(round_type, '')").isin(*ROUNDS),
    }
    return records.withColumns({**parsed_values, **flags}).withColumnRenamed(
        "round_type", "round_name"
    )


def parse_seasons(seasons: DataFrame) -> DataFrame:
    """Parse the season list's `season_year` as an integer. Unparseable values become null."""
    return seasons.withColumn("season_year", parse_integer(F.col("season_year")))


def team_list_rules() -> dict[str, Column]:
    """Return the violation conditions for the team list, keyed by rule name."""
    return {"null_listed_name": F.isnull("team_name")}


def season_list_rules() -> dict[str, Column]:
    """Return the violation conditions for the season list, keyed by rule name."""
    return {
        "bad_listed_year": F.isnull(parse_integer(F.col("season_year"))),
        "bad_listed_type": ~F.expr("nvl(season_type, '')").isin(*SEASON_TYPES),
    }


def violations(bundles: Bundles) -> DataFrame:
    """Return the invalid row count and the first invalid game record id per bundle and violated rule."""
    return count_violations(
        bundles,
        parse_records(bundles.games),
        {rule: F.col(rule) for rule in RECORD_RULES},
    )


def count_violations(
    bundles: Bundles, games: DataFrame, game_rules: Mapping[str, Column]
) -> DataFrame:
    """Like `violations`, but validate the given `games` against `game_rules` instead of the bundles' own games."""

    def find_violations(
        df: DataFrame, rules: Mapping[str, Column], *id_cols: str
    ) -> DataFrame:
        return df.select(
            "bundle_id", *id_cols, F.explode(all_matching_labels(rules)).alias("rule")
        )

    list_errors = find_violations(bundles.teams, team_list_rules()).union(
        find_violations(bundles.seasons, season_list_rules())
    )
    return (
        find_violations(games, game_rules, "record_id")
        .unionByName(list_errors, allowMissingColumns=True)
        .groupBy("bundle_id", "rule")
        .agg(
            F.count("*").alias("bad_rows"), F.min("record_id").alias("first_record_id")
        )
    )
