"""Franchise analytics: standings, head-to-head records, titles, streaks and recent form.

Every public function takes the output of `enrich.franchise_games` and only counts games that pass
`filter_contested_games`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import REGULAR_ROUND, SUPER_BOWL
from gridledger.functions.seasons import GAME_ORDER
from gridledger.operators.joins import attach
from gridledger.operators.runs import find_candidate_runs
from gridledger.operators.sequences import (
    LastNonNull,
    LastNValues,
    RunningSum,
    with_running_aggregates,
)
from gridledger.operators.sides import filter_contested_games, get_contested_sides
from gridledger.sources.scratch import materialize

# Target number of rows (two per game) that each task sorts when computing streaks.
SIDES_PER_TASK = 500_000

# SQL expressions, evaluated per game side, that are summed into a franchise's record.
RECORD_EXPRESSIONS = {
    "wins": "bigint(margin > 0)",
    "losses": "bigint(margin < 0)",
    "ties": "bigint(margin = 0)",
    "points_for": "bigint(points_for)",
    "points_against": "bigint(points_against)",
}


def decided(games: DataFrame) -> DataFrame:
    """Return contested games that were not tied, with `winner` and `loser` columns."""
    return (
        filter_contested_games(games)
        .filter("home_score <> away_score")
        .selectExpr(
            "*",
            "if(home_score > away_score, home_franchise, away_franchise) AS winner",
            "if(home_score > away_score, away_franchise, home_franchise) AS loser",
        )
    )


def season_standings(games: DataFrame) -> DataFrame:
    """Compute the standings for each regular season: record, points, rank and mean opponent win rate."""
    key_columns = ["season_year", "franchise"]
    matchups = materialize(
        get_contested_sides(games.filter(F.col("round_name") == REGULAR_ROUND))
        .groupBy(*key_columns, "opponent")
        .agg(
            F.count("*").alias("games"),
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in RECORD_EXPRESSIONS.items()
            ),
        )
    )
    records = materialize(
        matchups.groupBy(*key_columns)
        .agg(*(F.sum(name).alias(name) for name in RECORD_EXPRESSIONS))
        .selectExpr("*", "points_for - points_against AS difference")
    )
    win_rates = records.selectExpr(
        "season_year", "franchise AS opponent", "wins / (wins + losses + ties) AS rate"
    )
    schedule_strength = (
        attach(matchups, win_rates, ["season_year", "opponent"])
        .groupBy(*key_columns)
        .agg(F.expr("sum(games * rate) / sum(games) AS opponent_win_rate"))
    )
    ranked_records = attach(
        records, _rank_records(records), ["season_year", "wins", "difference"]
    )
    return ranked_records.join(schedule_strength, key_columns).select(
        *key_columns, *RECORD_EXPRESSIONS, "place", "opponent_win_rate"
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents. `franchise_a` is the one that sorts first."""
    return (
        get_contested_sides(games)
        .filter("franchise < opponent")
        .groupBy(
            F.col("franchise").alias("franchise_a"),
            F.col("opponent").alias("franchise_b"),
        )
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(margin > 0) AS a_wins"),
            F.expr("count_if(margin < 0) AS b_wins"),
            F.expr("count_if(margin = 0) AS ties"),
            F.sum("points_for").alias("a_points"),
            F.sum("points_against").alias("b_points"),
            F.min("season_year").alias("first_season"),
            F.max_by("game_id", F.struct(*GAME_ORDER)).alias("last_game_id"),
        )
    )


def super_bowl_history(games: DataFrame) -> DataFrame:
    """Every decided Super Bowl, with the winner's title count and both sides' regular-season wins."""
    results = decided(games)
    super_bowls = results.filter(F.col("round_name") == SUPER_BOWL).selectExpr(
        "game_id",
        "season_year",
        "winner",
        "loser",
        "greatest(home_score, away_score) AS winner_score",
        "least(home_score, away_score) AS loser_score",
    )
    titles = with_running_aggregates(
        super_bowls,
        ["winner"],
        ["season_year", "game_id"],
        titles_before=RunningSum(),
        last_title=LastNonNull("season_year"),
    )
    regular_wins = (
        results.filter(F.col("round_name") == REGULAR_ROUND)
        .groupBy("season_year", "winner")
        .count()
    )
    for side in ("winner", "loser"):
        wins = regular_wins.selectExpr(
            "season_year", f"winner AS {side}", f"count AS {side}_wins"
        )
        titles = attach(titles, wins, ["season_year", side], "left")
    return titles.selectExpr(
        *super_bowls.columns,
        "titles_before + 1 AS title_no",
        "season_year - last_title AS years_since_title",
        "nvl(winner_wins, 0) AS winner_regular_wins",
        "nvl(loser_wins, 0) AS loser_regular_wins",
    )


def compute_streaks(
    games: DataFrame,
    game_count: int | None = None,
    sides_per_task: int = SIDES_PER_TASK,
) -> DataFrame:
    """Compute each franchise's longest winning and losing streaks and its current streak, across seasons.

    `game_count` is only used to choose the number of sort partitions. Pass it if known to avoid a `count()` action.
    """
    side_count = 2 * (games.count() if game_count is None else game_count)
    num_partitions = max(
        side_count // sides_per_task + 1,
        games.sparkSession.sparkContext.defaultParallelism,
    )
    outcomes = get_contested_sides(games).selectExpr(
        "franchise",
        *GAME_ORDER,
        "CASE WHEN margin > 0 THEN 'W' WHEN margin < 0 THEN 'L' ELSE 'T' END AS outcome",
    )
    runs = find_candidate_runs(
        outcomes, "franchise", GAME_ORDER, "outcome", num_partitions
    )
    longest_win_streak_expr = (
        "min(if(outcome = 'W', (-length, run_no, first_game_id, last_game_id), NULL))"
    )
    return runs.groupBy("franchise").agg(
        F.expr("max(if(outcome = 'W', length, 0)) AS longest_wins"),
        F.expr(f"{longest_win_streak_expr}.first_game_id AS win_start_game_id"),
        F.expr(f"{longest_win_streak_expr}.last_game_id AS win_end_game_id"),
        F.expr("max(if(outcome = 'L', length, 0)) AS longest_losses"),
        F.max_by("outcome", "run_no").alias("current_outcome"),
        F.max_by("length", "run_no").alias("current_length"),
    )


def compute_recent_form(games: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each franchise's record before every game, both all-time and over the previous `window_size` games."""
    running_stats = with_running_aggregates(
        get_contested_sides(games).select("franchise", *GAME_ORDER, "margin"),
        ["franchise"],
        GAME_ORDER,
        games_before=RunningSum(),
        wins_before=RunningSum("int(margin > 0)"),
        margins=LastNValues("margin", window_size),
    )
    return running_stats.selectExpr(
        "franchise",
        "game_id",
        "games_before",
        "wins_before",
        "size(filter(margins, m -> m > 0)) AS recent_wins",
        "try_divide(aggregate(margins, 0L, (total, m) -> total + m), size(margins)) AS recent_margin",
    )


def _rank_records(records: DataFrame) -> DataFrame:
    """Rank each distinct (wins, difference) within its season. Tied records share a rank.

    Ranking distinct records instead of franchises avoids sending all rows of a large season to a single task.
    """
    window_spec = "PARTITION BY season_year ORDER BY wins DESC, difference DESC ROWS UNBOUNDED PRECEDING"
    return (
        records.groupBy("season_year", "wins", "difference")
        .count()
        .selectExpr(
            "season_year",
            "wins",
            "difference",
            f"sum(count) OVER ({window_spec}) - count + 1 AS place",
        )
    )
