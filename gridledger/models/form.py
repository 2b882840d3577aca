"""Form features for both teams in a game, using only data available before its season began."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.models.pooling import sum_by_franchise_season, with_home_away_columns
from gridledger.operators.enrich import SIDES, map_teams_to_franchises, with_season

TYPICAL_POINTS = 21

# A season's weight is multiplied by this factor for each year that passes.
_YEARLY_DECAY = 0.6
# Shrinks the form of a franchise with few games towards the average.
_PRIOR_GAMES = 8
# Compression has little effect within about this many points of a typical score.
_TYPICAL_SPREAD = 30


def compress_score(score: str) -> str:
    """Return SQL for a score's deviation from typical, asinh-compressed so that an outlier like a mistyped 470 cannot dominate."""
    return f"{_TYPICAL_SPREAD} * asinh((double({score}) - {TYPICAL_POINTS}) / {_TYPICAL_SPREAD})"


def decompress_score(value: str) -> str:
    """Return SQL that converts `value` back to a score, inverting `compress_score`."""
    return f"{TYPICAL_POINTS} + {_TYPICAL_SPREAD} * sinh({value} / {_TYPICAL_SPREAD})"


# Every metric is 0 for an average team, which is also the default for an unknown team.
_METRICS = {
    "winning": "sign(margin)",
    "offence": compress_score("points_for"),
    "defence": f"-{compress_score('points_against')}",
    "experience": "1D",
}
FORM_FEATURES = [f"{side}_{metric}" for side in SIDES for metric in _METRICS]


def build_form_features(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Return every game with its season and `FORM_FEATURES`, computed from all strictly earlier season years."""
    games = with_season(star.games, star.seasons)
    teams = map_teams_to_franchises(star.teams, aliases)
    metric_exprs = {
        name: f"if(margin IS NULL, 0D, {expr})" for name, expr in _METRICS.items()
    }
    season_totals = sum_by_franchise_season(games, teams, metric_exprs)
    averages = (
        f"{metric} / (experience + {_PRIOR_GAMES}) AS {metric}" for metric in _METRICS
    )
    form = _compute_decayed_totals(season_totals).selectExpr(
        "franchise", "season_year", *averages
    )
    return with_home_away_columns(games, teams, form, list(_METRICS)).fillna(
        0.0, FORM_FEATURES
    )


def _compute_decayed_totals(season_totals: DataFrame) -> DataFrame:
    """Compute, for each franchise season, the exponentially decayed sum of each metric over earlier seasons.

    A franchise has at most one row per year, so its history can be aggregated within one small array.
    """

    def accumulate_season(acc: Column, season: Column) -> Column:
        previous = F.element_at(acc, -1)
        decay = F.pow(
            _YEARLY_DECAY, season.next_year.cast("long") - previous.season_year
        )
        decayed = (
            ((previous[name] + season.sums[name]) * decay).alias(name)
            for name in _METRICS
        )
        return F.array_append(
            acc, F.struct(season.next_year.alias("season_year"), *decayed)
        )

    history = F.sort_array(F.collect_list(F.struct("season_year", *_METRICS))).alias(
        "history"
    )
    seasons = F.expr(
        "transform(history, (sums, at) -> struct(sums, get(history, at + 1).season_year AS next_year))"
    )
    initial = F.struct(
        F.expr("history[0].season_year AS season_year"),
        *(F.lit(0.0).alias(name) for name in _METRICS),
    )
    totals = F.inline(F.aggregate(seasons, F.array(initial), accumulate_season))
    return (
        season_totals.groupBy("franchise")
        .agg(history)
        .select("franchise", totals)
        .filter("season_year IS NOT NULL")
    )
