"""Estimate the probability that an in-progress game ends with a previously unseen scoreline.

Completed games give the distribution of a side's remaining points at each stage. The model is refit
weekly on the data available at that time, so neither a game's own final score nor any later game leaks
into its estimate. The two sides' remaining points are assumed to be independent, so the sum over all
final scores can be computed one side at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.operators.enrich import scored
from gridledger.operators.joins import attach
from gridledger.operators.polls import POLL_ORDER, parse_poll_scores
from gridledger.session import get_shuffle_partitions

_QUARTER_SECONDS = 900
_OVERTIME = 5
# A stage is 5 minutes of game time, or 15 minutes of wall-clock time if the poll has no game clock.
_STAGE_SECONDS = 300
_STAGE_WALL_MINUTES = 15
_REGULATION_STAGES = 12
_WEEK_SECONDS = 7 * 86_400
_MODEL_KEY = ["week", "stage"]


def get_in_progress_polls(polls: DataFrame, clocks: DataFrame) -> DataFrame:
    """Return the deduplicated, scored polls of in-progress games, with their `week` and `stage`.

    `final` is the first final score received for the game. `usable_from` is the first week by whose start
    both that score and the poll were available.
    """
    scores = parse_poll_scores(polls).select(
        "event_id", *POLL_ORDER, "arrived_at", *SCORELINE_COLUMNS, "completed"
    )
    is_final = F.expr("completed AND home_score IS NOT NULL AND away_score IS NOT NULL")
    available_at = F.greatest("polled_at", "arrived_at")
    games = scores.groupBy("event_id").agg(
        F.min("polled_at").alias("first_poll"),
        F.min_by(
            F.struct(*SCORELINE_COLUMNS),
            F.when(is_final, F.struct(available_at, "poll_id")),
        ).alias("final"),
        F.min(F.when(is_final, available_at)).alias("final_at"),
    )
    live_polls = (
        scored(scores)
        .filter("completed IS NOT TRUE")
        .distinct()
        .join(clocks, "poll_id", "left")
    )
    elapsed_minutes = "(unix_seconds(polled_at) - unix_seconds(first_poll)) DIV 60"
    has_clock = f"quarter_no BETWEEN 1 AND {_OVERTIME} AND seconds_left BETWEEN 0 AND {_QUARTER_SECONDS}"
    clock_stage = (
        f"(quarter_no * {_QUARTER_SECONDS} - seconds_left) DIV {_STAGE_SECONDS}"
    )
    return attach(live_polls, games, ["event_id"]).selectExpr(
        "poll_id",
        "event_id",
        "polled_at",
        *SCORELINE_COLUMNS,
        f"{elapsed_minutes} AS minutes_played",
        f"{_week_index_sql('polled_at')} AS week",
        f"if({has_clock}, {clock_stage}, {elapsed_minutes} DIV {_STAGE_WALL_MINUTES}) AS stage",
        "final",
        f"{_week_index_sql('greatest(polled_at, arrived_at, final_at)')} + 1 AS usable_from",
    )


def fit_remaining_points(live_polls: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate the probability (`chance`) of each number of remaining `points` for a side, per week and stage.

    Each week uses all observations available by then. To handle the cold start, the scoreline counts in
    `history` act as a prior with the weight of one observation, with scores scaled to the time remaining.
    """
    model_keys = live_polls.select(*_MODEL_KEY).distinct()
    remaining_points = F.array(
        *(F.expr(f"bigint(final.{score}) - {score}") for score in SCORELINE_COLUMNS)
    )
    observed = (
        live_polls.filter("final IS NOT NULL")
        .select("stage", "usable_from", F.explode(remaining_points).alias("points"))
        .groupBy("stage", "usable_from", "points")
        .count()
        .join(model_keys, "stage")
        .filter("usable_from <= week")
        .selectExpr(*_MODEL_KEY, "points", "double(count) AS weight")
    )
    remaining_fraction = f"greatest(1 - stage / {_REGULATION_STAGES}, 0)"
    prior = model_keys.select(
        *_MODEL_KEY, F.inline_outer(_compute_score_distribution(history).scalar())
    ).selectExpr(
        *_MODEL_KEY,
        f"bigint(round(nvl(score, 0) * {remaining_fraction}))",
        "nvl(share, 1)",
    )
    return (
        observed.union(prior)
        .groupBy(*_MODEL_KEY, "points")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            *_MODEL_KEY,
            "points",
            "weight / sum(weight) OVER (PARTITION BY week, stage) AS chance",
        )
    )


def new_scoreline_chance(
    live_polls: DataFrame, remaining_points: DataFrame, seen: DataFrame
) -> DataFrame:
    """Add `new_scoreline_chance` to `get_in_progress_polls` output, computed once per week, stage and scoreline."""
    # Game states are small but fan out in the joins, so set the partition count explicitly instead of by size.
    distinct_states = live_polls.select(*_MODEL_KEY, *SCORELINE_COLUMNS).distinct()
    states = distinct_states.repartition(
        get_shuffle_partitions(live_polls.sparkSession), *_MODEL_KEY, "home_score"
    )
    # Per model key, current home score and final away score: the probability of an already seen final scoreline.
    seen_probabilities = (
        states.select(*_MODEL_KEY, "home_score")
        .distinct()
        .join(remaining_points, _MODEL_KEY)
        .selectExpr("*", "home_score + points AS final_home")
        .join(
            seen.selectExpr(
                "bigint(home_score) AS final_home", "bigint(away_score) AS final_away"
            ),
            "final_home",
        )
        .groupBy(*_MODEL_KEY, "home_score", "final_away")
        .agg(F.sum("chance").alias("seen_chance"))
    )
    unseen_probabilities = (
        states.join(remaining_points, _MODEL_KEY)
        .selectExpr("*", "away_score + points AS final_away")
        .join(seen_probabilities, [*_MODEL_KEY, "home_score", "final_away"], "left")
        .groupBy(*_MODEL_KEY, *SCORELINE_COLUMNS)
        .agg(
            F.expr(
                "greatest(round(sum(chance * (1 - nvl(seen_chance, 0))), 9), 0D) AS new_scoreline_chance"
            )
        )
    )
    return attach(live_polls, unseen_probabilities, [*_MODEL_KEY, *SCORELINE_COLUMNS])


def _week_index_sql(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {_WEEK_SECONDS})"


def _compute_score_distribution(history: DataFrame) -> DataFrame:
    """Return a single row with an array of every observed home or away score and its relative frequency."""
    return (
        history.selectExpr("explode(array(home_score, away_score)) AS score", "games")
        .groupBy("score")
        .agg(F.sum("games").alias("uses"))
        .selectExpr("struct(score, uses / sum(uses) OVER () AS share) AS entry")
        .agg(F.collect_list("entry"))
    )
