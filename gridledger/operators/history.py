"""Scoreline history and scoring trends, computed in game order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.functions.seasons import GAME_ORDER
from gridledger.operators.enrich import scored, with_game_order, with_season
from gridledger.operators.joins import attach
from gridledger.operators.sequences import (
    LastNonNull,
    RunningSum,
    with_running_aggregates,
)

_SCORELINE_YEAR_WINDOW = (
    "OVER (PARTITION BY home_score, away_score ORDER BY season_year)"
)


def get_first_game_per_scoreline(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the `game_id` of the first game that ended with each scoreline."""
    return (
        _aggregate_weekly_scorelines(games, seasons)
        .groupBy(*SCORELINE_COLUMNS)
        .agg(F.expr("min(first).game_id AS game_id"))
    )


def scoreline_history(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return each scoreline's game count, first and last game, and longest gap between occurrences in years."""
    yearly_stats = (
        _aggregate_weekly_scorelines(games, seasons)
        .groupBy(*SCORELINE_COLUMNS, "season_year")
        .agg(
            F.sum("games").alias("games"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .selectExpr(
            "*", f"season_year - lag(season_year) {_SCORELINE_YEAR_WINDOW} AS gap"
        )
    )
    return yearly_stats.groupBy(*SCORELINE_COLUMNS).agg(
        F.sum("games").alias("games"),
        F.expr("min(first).game_id AS first_game_id"),
        F.min("season_year").alias("first_season"),
        F.expr("max(last).game_id AS last_game_id"),
        F.max("season_year").alias("last_season"),
        F.expr("int(count(*)) AS seasons_seen"),
        F.max("gap").alias("longest_gap"),
    )


def compute_game_novelty(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Determine whether each scored game's scoreline was new at the time and when it previously occurred."""
    scored_games = with_game_order(scored(games), seasons).select(
        *SCORELINE_COLUMNS, *GAME_ORDER
    )
    occurrences = with_running_aggregates(
        scored_games,
        SCORELINE_COLUMNS,
        GAME_ORDER,
        earlier_games=RunningSum(),
        previous_game_id=LastNonNull("game_id"),
        previous_year=LastNonNull("season_year"),
    )
    return attach(
        occurrences,
        _get_new_scorelines_by_week(games, seasons),
        ["season_year", "matchday"],
    ).selectExpr(
        "game_id",
        *SCORELINE_COLUMNS,
        "earlier_games + 1 AS occurrence_no",
        "earlier_games = 0 AS is_first",
        "previous_game_id",
        "season_year - previous_year AS years_since",
        "earlier_firsts + size(filter(first_ids, id -> id <= game_id)) AS scorelines_so_far",
    )


def new_scorelines_per_season(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Count the scorelines first seen in each season year, including years without games."""
    yearly_counts = (
        with_season(scored(games), seasons)
        .groupBy(*SCORELINE_COLUMNS, "season_year")
        .agg(F.count("*").alias("games"))
        .selectExpr("*", f"lag(season_year) {_SCORELINE_YEAR_WINDOW} IS NULL AS is_new")
        .groupBy("season_year")
        .agg(
            F.sum("games").alias("games"),
            F.count("*").alias("scorelines"),
            F.expr("count_if(is_new) AS new_scorelines"),
        )
    )
    all_years = (
        seasons.select("season_year")
        .distinct()
        .join(yearly_counts, "season_year", "left")
        .fillna(0)
    )
    return all_years.selectExpr(
        "*",
        "sum(new_scorelines) OVER (ORDER BY season_year) AS total_scorelines",
        "try_divide(new_scorelines, games) AS new_share",
    )


def scoring_trends(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute scoring, margins and home advantage by season and round, with subtotals labelled `All`.

    Games are pre-aggregated by season and round, so the cube expands those totals rather than every game row.
    """
    totals = (
        scored(games)
        .groupBy("season_id", "round_name")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(home_score > away_score) AS home_wins"),
            F.expr("count_if(home_score < away_score) AS away_wins"),
            F.sum("home_score").alias("home_points"),
            F.sum("away_score").alias("away_points"),
        )
    )
    measures = ("games", "home_wins", "away_wins", "home_points", "away_points")
    cube = with_season(totals, seasons).cube("season_year", "round_name")
    return cube.agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    ).selectExpr(
        "nvl(string(season_year), 'All') AS season",
        "nvl(round_name, 'All') AS round_name",
        "games",
        "home_wins",
        "away_wins",
        "games - home_wins - away_wins AS ties",
        "home_wins / games AS home_win_rate",
        "(home_points + away_points) / games AS mean_points",
        "(home_points - away_points) / games AS mean_margin",
    )


def _get_new_scorelines_by_week(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """For each week with scored games, return the ids of games with a new scoreline and the count from prior weeks."""
    is_first = "first = min(first) OVER (PARTITION BY home_score, away_score)"
    return (
        _aggregate_weekly_scorelines(games, seasons)
        .selectExpr(
            "season_year",
            "first.matchday",
            f"if({is_first}, first.game_id, NULL) AS first_id",
        )
        .groupBy("season_year", "matchday")
        .agg(
            F.collect_list("first_id").alias("first_ids"),
            F.count("first_id").alias("firsts"),
        )
        .selectExpr(
            "*",
            "sum(firsts) OVER (ORDER BY season_year, matchday) - firsts AS earlier_firsts",
        )
    )


def _aggregate_weekly_scorelines(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Count `games` per scoreline and week, with the `first` and `last` game as sortable structs.

    Games within a week are ordered by id alone, so this pass over all games is a plain hash aggregation.
    """
    weekly_stats = (
        scored(games)
        .groupBy(*SCORELINE_COLUMNS, "season_id", "week_number")
        .agg(
            F.count("*").alias("games"),
            F.min("game_id").alias("first_id"),
            F.max("game_id").alias("last_id"),
        )
    )
    return with_game_order(weekly_stats, seasons).selectExpr(
        *SCORELINE_COLUMNS,
        "season_year",
        "games",
        "struct(season_year, matchday, first_id AS game_id) AS first",
        "struct(season_year, matchday, last_id AS game_id) AS last",
    )
