"""Propose entries that are missing from the alias list.

A misspelling is a name that nearly matches one with more games. A rename is a name whose last season
directly precedes another name's first, where both played largely the same opponents.

The name and opponent tables use sort-merge join hints. They compress so well that Spark would
underestimate their size and broadcast them, holding a dozen on the driver at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.functions.names import match_key
from gridledger.operators.enrich import map_teams_to_franchises, with_season
from gridledger.operators.franchises import summarize_team_eras
from gridledger.operators.joins import attach
from gridledger.operators.sequences import RunningSum, with_running_aggregates
from gridledger.operators.sides import explode_game_sides
from gridledger.operators.spellings import find_single_edit_pairs
from gridledger.sources.scratch import materialize

# A rename requires at least this many shared opponents and this Jaccard similarity between the opponent sets.
MIN_SHARED_OPPONENTS = 3
MIN_OPPONENT_OVERLAP = 0.3

# Names one edit apart may be different clubs, so a typo also requires a game count ratio below this threshold.
_TYPO_GAMES_RATIO = 0.5

# Maximum contribution of each evidence type to confidence, which is a ranking score and not a probability.
_SAME_KEY_WEIGHT = 0.99
_ONE_EDIT_WEIGHT = 0.95
_SHARED_OPPONENTS_WEIGHT = 0.6
_SHARED_WORD_WEIGHT = 0.35


def suggest_aliases(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Return the best proposal, if any, for each name without an alias, with `kind`, `confidence` and `evidence`.

    `new_name` is the franchise of the `matched_name`, because aliases are not resolved transitively.
    """
    teams = materialize(
        map_teams_to_franchises(star.teams, aliases)
        .join(
            summarize_team_eras(star.games, star.seasons).hint("merge"),
            "team_id",
            "left",
        )
        .fillna(0, ["games"])
    )
    proposals = (
        _propose_by_match_key(teams)
        .union(_propose_by_edit_distance(teams))
        .union(_propose_renames(teams, star))
    )
    return (
        proposals.filter(
            "old.franchise <> new.franchise AND old.team_name <> new.franchise"
        )
        .selectExpr(
            "old.team_name AS old_name",
            "new.franchise AS new_name",
            "new.team_name AS matched_name",
            "kind",
            "confidence",
            "evidence",
            "row_number() OVER (PARTITION BY old.team_id ORDER BY confidence DESC, new.team_id, kind) AS choice",
        )
        .filter("choice = 1")
        .join(aliases.hint("merge"), "old_name", "left_anti")
        .drop("choice")
    )


def find_overlapping_schedules(
    old_schedules: DataFrame, new_schedules: DataFrame
) -> DataFrame:
    """Return the (old_id, new_id) pairs with enough opponent overlap, given two (team_id, year, opponent) tables.

    Joining on every opponent would be quadratic for high-frequency opponents. With opponents sorted
    by ascending frequency, two lists that share n entries must share one before their last n - 1,
    so only those prefixes are joined (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). No pair
    that meets the thresholds is missed.
    """
    schedule_key = ["role", "team_id"]
    combined = old_schedules.selectExpr("*", "'old' AS role").unionByName(
        new_schedules.selectExpr("*", "'new' AS role")
    )
    opponent_rarity = combined.groupBy("year", "opponent").agg(
        (-F.count("*")).alias("rarity")
    )
    sizes = combined.groupBy(*schedule_key).agg(F.count("*").alias("size"))
    with_rarity = attach(combined, opponent_rarity.hint("merge"), ["year", "opponent"])
    ranked = with_running_aggregates(
        with_rarity, schedule_key, ["rarity", "opponent"], commoner=RunningSum()
    )
    schedules = materialize(attach(ranked, sizes.hint("merge"), schedule_key))

    def select_role(df: DataFrame, role: str) -> DataFrame:
        columns = (f"team_id AS {role}_id", f"size AS {role}_size", "year", "opponent")
        return df.filter(F.col("role") == role).selectExpr(*columns).hint("merge")

    prefixes = schedules.filter(
        f"commoner + 1 >= greatest({MIN_SHARED_OPPONENTS}, {MIN_OPPONENT_OVERLAP} * size)"
    )
    candidates = (
        select_role(prefixes, "old")
        .join(select_role(prefixes, "new"), ["year", "opponent"])
        .filter(
            f"least(old_size, new_size) >= {MIN_OPPONENT_OVERLAP} * greatest(old_size, new_size)"
        )
    )
    return (
        candidates.select("old_id", "new_id")
        .distinct()
        .join(select_role(schedules, "old"), "old_id")
        .join(select_role(schedules, "new"), ["new_id", "year", "opponent"])
        .groupBy("old_id", "new_id")
        .agg(
            F.count("*").alias("shared"),
            F.expr("max(old_size + new_size) - count(*) AS opponents"),
        )
        .filter(
            f"shared >= greatest({MIN_SHARED_OPPONENTS}, {MIN_OPPONENT_OVERLAP} * opponents)"
        )
    )


def _propose_by_match_key(teams: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one with its match key, avoiding all-pairs joins in large groups."""
    keyed = materialize(
        teams.select("team_id", "games", match_key(F.col("team_name")).alias("key"))
    ).filter("key <> ''")
    canonical = (
        keyed.groupBy("key")
        .agg(F.expr("min_by(team_id, struct(-games, team_id)) AS new_id"))
        .hint("merge")
    )
    pairs = _with_teams(
        attach(keyed, canonical, ["key"]).selectExpr("team_id AS old_id", "new_id"),
        teams,
    )
    return _build_proposals(
        pairs,
        "misspelling",
        F.lit(_SAME_KEY_WEIGHT),
        _format_evidence("same letters and digits"),
    )


def _propose_by_edit_distance(teams: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, team_id_a, team_id_b, team_id_b, team_id_a) AS (old_id, new_id)"
    )
    games_ratio = F.try_divide("old.games", "new.games")
    pairs = _with_teams(
        find_single_edit_pairs(teams).selectExpr(stack_expr), teams
    ).filter(games_ratio < _TYPO_GAMES_RATIO)
    return _build_proposals(
        pairs,
        "misspelling",
        _ONE_EDIT_WEIGHT - games_ratio,
        _format_evidence("one letter apart"),
    )


def _format_evidence(match_reason: str) -> Column:
    return F.format_string(
        f"{match_reason}; %d games against %d", "old.games", "new.games"
    )


def _propose_renames(teams: DataFrame, star: StarSchema) -> DataFrame:
    """Propose each name's most likely predecessor, if any, based on shared opponents and shared words."""
    sides = explode_game_sides(with_season(star.games, star.seasons), "team_id").select(
        "team_id", "season_year", "opponent"
    )
    opponents = teams.selectExpr("team_id AS opponent", "franchise").hint("merge")
    edges = materialize(
        sides.join(teams.select("team_id", "first_season", "last_season"), "team_id")
        .filter("season_year IN (first_season, last_season)")
        .join(opponents, "opponent")
        .selectExpr(
            "team_id",
            "season_year",
            "first_season",
            "last_season",
            "franchise AS opponent",
        )
        .distinct()
    )
    old_schedules = edges.filter("season_year = last_season").selectExpr(
        "team_id", "season_year + 1 AS year", "opponent"
    )
    new_schedules = edges.filter("season_year = first_season").selectExpr(
        "team_id", "season_year AS year", "opponent"
    )
    has_shared_word = F.arrays_overlap(
        *(F.split(F.lower(f"{role}.team_name"), " ") for role in ("old", "new"))
    )
    proposals = _build_proposals(
        _with_teams(find_overlapping_schedules(old_schedules, new_schedules), teams),
        "rename",
        _SHARED_OPPONENTS_WEIGHT * F.col("shared") / F.col("opponents")
        + _SHARED_WORD_WEIGHT * has_shared_word.cast("int"),
        F.format_string(
            "replaced in %d; %d of %d opponents shared",
            "new.first_season",
            "shared",
            "opponents",
        ),
    )
    return (
        proposals.selectExpr(
            "*",
            "rank() OVER (PARTITION BY new.team_id ORDER BY confidence DESC) AS choice",
        )
        .filter("choice = 1")
        .drop("choice")
    )


def _with_teams(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    for role in ("old", "new"):
        team_structs = teams.selectExpr(f"team_id AS {role}_id", f"struct(*) AS {role}")
        pairs = pairs.join(team_structs.hint("merge"), f"{role}_id")
    return pairs


def _build_proposals(
    pairs: DataFrame, kind: str, confidence: Column, evidence: Column
) -> DataFrame:
    details = {"kind": F.lit(kind), "confidence": confidence, "evidence": evidence}
    return pairs.withColumns(details).select("old", "new", *details)
