"""Elo ratings, updated once per season.

Each season depends on the previous one, so seasons run sequentially, each distributed across the cluster. A batch
of seasons (the `stint` column) is chained into one query before the result is materialized. A batch's working table
has one row per franchise that plays in that batch, and each season adds `games_<n>` and `rating_<n>` columns.
"""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.graphs.codes import FranchiseCodes
from gridledger.operators.enrich import with_season
from gridledger.operators.sides import symmetrize_pairings, aggregate_season_pairings
from gridledger.sources.scratch import (
    leaving_only_the_result,
    materialize,
    materialize_with_metrics,
)

INITIAL_RATING = 1500
# The rating difference at which the stronger side is expected to win ten times as often.
SCALE = 400
# A season's rating change is K * mean(actual - expected score). Short seasons are averaged over a full season's games.
SEASON_K_FACTOR = 320
FULL_SEASON_GAMES = 16

# A franchise with more opponents than this in one season is salted across tasks. The `lane` column holds the salt.
OPPONENTS_PER_SALT_BUCKET = 100_000

_SEASONS_PER_BATCH = 6
_BATCH_WINDOW_SQL = "OVER (PARTITION BY franchise ORDER BY stint)"


@leaving_only_the_result
def elo_ratings(
    star: StarSchema,
    aliases: DataFrame,
    opponents_per_lane: int = OPPONENTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each franchise's game count and its Elo rating before and after each season year it played."""
    codes = FranchiseCodes.of(star.teams, aliases)
    season_games = codes.encode(with_season(star.games, star.seasons)).filter(
        "season_year IS NOT NULL"
    )
    season_pairings = aggregate_season_pairings(
        season_games, lead="bigint(sign(margin))"
    ).hint("rebalance", "season_year")
    pairings = materialize(season_pairings, partition_by="season_year")
    season_years = sorted(
        row.season_year for row in pairings.select("season_year").distinct().collect()
    )
    directed_pairings = symmetrize_pairings(pairings).selectExpr(
        "*", f"floor(season_year / {_SEASONS_PER_BATCH}) AS stint"
    )
    members, metrics = materialize_with_metrics(
        _build_batch_members(directed_pairings, opponents_per_lane),
        lanes="nvl(max(lanes), 1)",
    )
    use_salting = metrics["lanes"] > 1
    routes = _build_opponent_routes(directed_pairings, members, use_salting)

    starting_ratings = members.filter("debut").selectExpr(
        "franchise", "stint AS due", f"{INITIAL_RATING}D AS rating_0"
    )
    history = directed_pairings.limit(0).selectExpr(
        "franchise",
        "season_year",
        "0L AS games",
        "0D AS rating_before",
        "0D AS rating_after",
    )
    for batch_id, years in groupby(
        season_years, lambda year: year // _SEASONS_PER_BATCH
    ):
        query = "SELECT franchise, rating_0 FROM {ratings}"
        season_exprs = []
        for season_index, year in enumerate(years):
            query = _build_season_update_sql(query, season_index, year, use_salting)
            season_exprs.append(
                f"{year}, games_{season_index + 1}, rating_{season_index}, rating_{season_index + 1}"
            )
        self_routes = _build_self_routes(members.filter(f"stint = {batch_id}"))
        updated_ratings = routes.sparkSession.sql(
            query,
            ratings=starting_ratings.filter(f"due = {batch_id}"),
            routes=routes,
            own=self_routes,
        )
        # Every later batch filters this output on `due`, so sort by it to enable data skipping.
        batch_ratings = materialize(updated_ratings.sortWithinPartitions("due"))
        history = history.union(
            batch_ratings.selectExpr(
                "franchise", f"stack({len(season_exprs)}, {', '.join(season_exprs)})"
            )
        )
        starting_ratings = starting_ratings.union(
            batch_ratings.select("franchise", "due", f"rating_{len(season_exprs)}")
        )

    return codes.with_names(history.filter("games > 0").hint("merge")).selectExpr(
        "season_year", "name AS franchise", "games", "rating_before", "rating_after"
    )


def _build_batch_members(
    directed_pairings: DataFrame, opponents_per_lane: int
) -> DataFrame:
    """Return one row per franchise and batch it plays in.

    `lanes` is its salt bucket count, `debut` flags its first batch, and `due` is the next batch it plays in.
    """
    return (
        directed_pairings.groupBy("franchise", "stint", "season_year")
        .count()
        .groupBy("franchise", "stint")
        .agg(F.expr(f"int(ceil(max(count) / {opponents_per_lane})) AS lanes"))
        .selectExpr(
            "*",
            f"lag(stint) {_BATCH_WINDOW_SQL} IS NULL AS debut",
            f"lead(stint) {_BATCH_WINDOW_SQL} AS due",
        )
        .sortWithinPartitions("stint")
    )


def _build_opponent_routes(
    directed_pairings: DataFrame, members: DataFrame, use_salting: bool
) -> DataFrame:
    """Build the per-season edges that route each opponent's rating to a franchise.

    Each edge includes the pair's game count (`meetings`) and the franchise's net wins (`lead`).
    Only franchises with more opponents than fit in one bucket are salted, so they are few enough to broadcast.
    """
    salt_sql = "0"
    if use_salting:
        skewed_franchises = members.filter("lanes > 1").select(
            "franchise", "stint", "lanes"
        )
        directed_pairings = directed_pairings.join(
            F.broadcast(skewed_franchises), ["franchise", "stint"], "left"
        )
        salt_sql = "pmod(hash(opponent), nvl(lanes, 1))"
    return directed_pairings.selectExpr(
        "season_year",
        "opponent AS sender",
        "franchise AS receiver",
        f"{salt_sql} AS lane",
        "meetings",
        "lead",
    )


def _build_self_routes(members: DataFrame) -> DataFrame:
    """Build the self-edges that route a franchise's own rating to each of its salt buckets.

    They are needed in every season of the batch, including seasons in which the franchise does not play.
    """
    return members.selectExpr(
        "franchise", "explode(sequence(0, lanes - 1)) AS lane", "due"
    )


def _build_season_update_sql(
    ratings_sql: str, season_index: int, year: int, use_salting: bool
) -> str:
    """Build the SQL that updates the working table for the season at `season_index` in its batch.

    The previous table is referenced only once, or the query plan would double with every season. Its columns are
    carried forward on each franchise's self-edge (`meetings = 0`). The join is inner and null-safe so that Spark can
    split partitions skewed on `sender`; see `joins.attach`. Unless `use_salting` is set, the
    window and the aggregation share one shuffle.
    """
    rating_col = f"rating_{season_index}"
    history_cols = [
        column
        for i in range(season_index)
        for column in (f"rating_{i}", f"games_{i + 1}")
    ]
    history_select_sql = "".join(
        f", if(meetings = 0, {column}, NULL) AS {column}" for column in history_cols
    )
    history_agg_sql = "".join(f", max({column}) AS {column}" for column in history_cols)
    residual_sql = f"(meetings + lead) / 2 - meetings / (1 + pow(10, ({rating_col} - own) / {SCALE}))"
    rating_delta_sql = f"{SEASON_K_FACTOR} * sum({residual_sql}) / greatest({FULL_SEASON_GAMES}, sum(meetings))"
    return f"""
        SELECT receiver AS franchise, max(next_due) AS due{history_agg_sql}, max(own) AS {rating_col},
               sum(meetings) AS games_{season_index + 1}, max(own) + {rating_delta_sql} AS rating_{season_index + 1}
        FROM (
            SELECT *, max(if(meetings = 0, {rating_col}, NULL)) OVER (PARTITION BY receiver{", lane" * use_salting}) AS own
            FROM (
                SELECT /*+ SHUFFLE_HASH(rated) */ receiver, lane, meetings, lead, next_due, {rating_col}{history_select_sql}
                FROM ({ratings_sql}) AS rated JOIN (
                    SELECT sender, receiver, lane, meetings, lead, NULL AS next_due
                    FROM {{routes}} WHERE season_year = {year}
                    UNION ALL SELECT franchise, franchise, lane, 0, 0, due FROM {{own}}
                ) ON franchise <=> sender
            )
        )
        GROUP BY receiver"""
