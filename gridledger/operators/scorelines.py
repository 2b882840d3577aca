"""Scoreline lookups and frequencies. Games with a missing score have no scoreline and are excluded."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS, StarSchema
from gridledger.functions.lines import format_dated_result, format_occurrences
from gridledger.functions.seasons import GAME_ORDER, decade
from gridledger.operators.enrich import (
    enriched_games,
    scored,
    with_game_order,
    with_season,
    with_team_names,
)
from gridledger.operators.joins import attach


def scoreline_counts(games: DataFrame) -> DataFrame:
    """Count `games` per scoreline."""
    return scored(games).groupBy(*SCORELINE_COLUMNS).agg(F.count("*").alias("games"))


def get_seen_scorelines(games: DataFrame) -> DataFrame:
    """Return the distinct scorelines that have occurred."""
    return scored(games).select(*SCORELINE_COLUMNS).distinct()


def deduplicate_lookups(lookups: DataFrame) -> DataFrame:
    """Remove duplicate deliveries of the same lookup."""
    return lookups.select("lookup_id", *SCORELINE_COLUMNS).distinct()


def find_games(star: StarSchema, home_score: int, away_score: int) -> DataFrame:
    """Return every game that ended with exactly this score, with its season, stored team names and display line."""
    if home_score < 0 or away_score < 0:
        raise ValueError(f"scores cannot be negative: {home_score} - {away_score}")
    matches = star.games.filter(
        (F.col("home_score") == home_score) & (F.col("away_score") == away_score)
    )
    return enriched_games(replace(star, games=matches)).select(
        "game_id",
        "season_year",
        "home_team",
        *SCORELINE_COLUMNS,
        "away_team",
        format_dated_result().alias("line"),
    )


def answer_lookups(lookups: DataFrame, games: DataFrame) -> DataFrame:
    """Return the number of games matching each lookup and whether its scoreline would be new."""
    joined = attach(
        deduplicate_lookups(lookups), scoreline_counts(games), SCORELINE_COLUMNS, "left"
    )
    return joined.selectExpr(
        "lookup_id",
        *SCORELINE_COLUMNS,
        "nvl(games, 0) AS games",
        "games IS NULL AS is_new",
    )


def top_scorelines(games: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most common scorelines. Ties go to the lower home score, then the lower away score."""
    sort_order = [F.desc("games"), *SCORELINE_COLUMNS]
    top_counts = scoreline_counts(games).orderBy(*sort_order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_counts.select(
        rank.alias("place"),
        *SCORELINE_COLUMNS,
        "games",
        format_occurrences().alias("line"),
    )


def top_scorelines_by_decade_and_round(
    games: DataFrame, seasons: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most common scorelines per decade and round, with their share of that group's scored games."""
    group_keys = ["decade", "round_name"]
    counts = (
        with_season(scored(games), seasons)
        .groupBy(decade().alias("decade"), "round_name", *SCORELINE_COLUMNS)
        .agg(F.count("*").alias("games"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("games").alias("period_games"))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("games"), *SCORELINE_COLUMNS)
    )
    top_counts = counts.withColumn("place", rank).filter(F.col("place") <= limit)
    return top_counts.join(totals, group_keys).selectExpr(
        *group_keys,
        "place",
        *SCORELINE_COLUMNS,
        "games",
        "games / period_games AS share",
    )


def get_recent_matches(
    lookups: DataFrame, star: StarSchema, limit: int = 10
) -> DataFrame:
    """Return the latest games for each requested scoreline; `place` 1 is the most recent.

    Spark also applies the rank limit before the shuffle, so a common scoreline shuffles at most `limit`
    rows per input task. Team names are joined only to the remaining games.
    """
    requested = scoreline_counts(star.games).join(
        lookups.select(*SCORELINE_COLUMNS).distinct(), SCORELINE_COLUMNS, "left_semi"
    )
    recency_window = Window.partitionBy(*SCORELINE_COLUMNS).orderBy(
        *(F.desc(column) for column in GAME_ORDER)
    )
    latest_games = (
        with_game_order(scored(star.games), star.seasons)
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= limit)
    )
    return with_team_names(
        latest_games.join(requested, SCORELINE_COLUMNS), star.teams
    ).select(
        *SCORELINE_COLUMNS,
        "place",
        "game_id",
        F.col("games").alias("total_matches"),
        format_dated_result().alias("line"),
    )


def build_winner_loser_grid(
    games: DataFrame, seasons: DataFrame, max_score: int = 100
) -> DataFrame:
    """Build the grid of winning versus losing scores: every cell up to `max_score`, plus any other observed cell."""
    cell_keys = ["high_score", "low_score"]
    cell_stats = (
        with_season(scored(games), seasons)
        .groupBy(
            F.greatest(*SCORELINE_COLUMNS).alias("high_score"),
            F.least(*SCORELINE_COLUMNS).alias("low_score"),
        )
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(home_score > away_score) AS home_wins"),
            F.min("season_year").alias("first_season"),
            F.max("season_year").alias("last_season"),
        )
    )
    grid = games.sparkSession.range(max_score + 1).selectExpr(
        "int(id) AS high_score", "explode(sequence(0, int(id))) AS low_score"
    )
    return grid.join(cell_stats, cell_keys, "full").fillna(0, ["games", "home_wins"])


def apply_count_deltas(
    counts: DataFrame, added: DataFrame | None, removed: DataFrame | None
) -> DataFrame:
    """Incrementally update `scoreline_counts` from added and removed games, without a full recount."""
    for games, sign in ((added, 1), (removed, -1)):
        if games is not None:
            counts = counts.unionByName(
                scored(games).selectExpr(*SCORELINE_COLUMNS, f"bigint({sign}) AS games")
            )
    return (
        counts.groupBy(*SCORELINE_COLUMNS)
        .agg(F.sum("games").alias("games"))
        .filter("games > 0")
    )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `scoreline_counts` snapshots, labelling each scoreline `appeared`, `vanished`, `same` or `changed`."""
    joined = before.withColumnRenamed("games", "games_before").join(
        after.withColumnRenamed("games", "games_after"), SCORELINE_COLUMNS, "full"
    )
    return joined.fillna(0, ["games_before", "games_after"]).selectExpr(
        "*",
        """CASE WHEN games_before = 0 THEN 'appeared'
                WHEN games_after = 0 THEN 'vanished'
                WHEN games_before = games_after THEN 'same'
                ELSE 'changed' END AS movement""",
    )
