"""Find stored team names that are likely spelling variants of one another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import match_key
from gridledger.operators.enrich import map_teams_to_franchises
from gridledger.operators.joins import attach
from gridledger.operators.sides import explode_game_sides
from gridledger.sources.scratch import materialize


def find_name_variants(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return teams that share a `match_key`, flagging groups that the aliases do not yet map to one franchise."""
    keyed_teams = materialize(
        map_teams_to_franchises(teams, aliases).withColumn(
            "match_key", match_key(F.col("team_name"))
        )
    )
    variant_groups = (
        keyed_teams.filter("match_key <> ''")
        .groupBy("match_key")
        .agg(
            F.min("team_id").alias("group_team_id"),
            F.count("*").alias("group_size"),
            F.expr("min(franchise) <> max(franchise) AS needs_alias"),
        )
        .filter("group_size > 1")
    )
    return attach(keyed_teams, variant_groups, ["match_key"]).select(
        "team_id",
        "team_name",
        "match_key",
        "group_team_id",
        "group_size",
        "franchise",
        "needs_alias",
    )


def find_single_edit_pairs(teams: DataFrame) -> DataFrame:
    """Return every pair of teams whose lowercased names have a Levenshtein distance of 1.

    Such names share the prefix before the edit and the suffix after it. Each name therefore gets a join key
    for every (prefix, suffix) around a gap of zero or one characters. Apart from hash collisions, only true
    pairs match, so the cost scales with the output size rather than with the size of any candidate block.

    Sort-merge joins are hinted. Otherwise Spark would estimate the size of the exploded keys from the
    compressed source names, and broadcast a table with a row for every character of every name.
    """
    lowercased_teams = teams.selectExpr(
        "team_id", "team_name", "lower(team_name) AS text"
    )
    distinct_names = materialize(
        lowercased_teams.groupBy("text").agg(F.min("team_id").alias("text_id"))
    )

    def build_join_keys(gap_width: int, id_column: str) -> DataFrame:
        gap_positions = distinct_names.filter(
            f"length(text) >= {gap_width}"
        ).selectExpr("*", f"explode(sequence(0, length(text) - {gap_width})) AS start")
        return gap_positions.selectExpr(
            f"text_id AS {id_column}",
            f"xxhash64(left(text, start), substring(text, start + {gap_width + 1})) AS around",
        )

    edit_keys = build_join_keys(1, "text_id_a").hint("merge")
    substitutions = edit_keys.join(build_join_keys(1, "text_id_b"), "around").filter(
        "text_id_a < text_id_b"
    )
    deletions = edit_keys.join(build_join_keys(0, "text_id_b"), "around")
    pairs = substitutions.union(deletions).drop("around").distinct()
    for side in "ab":
        team_lookup = lowercased_teams.join(
            distinct_names.hint("merge"), "text"
        ).selectExpr(
            f"text_id AS text_id_{side}",
            f"text AS text_{side}",
            f"struct(team_id, team_name) AS {side}",
        )
        pairs = pairs.join(team_lookup.hint("merge"), f"text_id_{side}")
    return pairs.filter("levenshtein(text_a, text_b, 1) = 1").selectExpr(
        "least(a, b).team_id AS team_id_a",
        "greatest(a, b).team_id AS team_id_b",
        "least(a, b).team_name AS name_a",
        "greatest(a, b).team_name AS name_b",
    )


def find_near_duplicates(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Return `find_single_edit_pairs` with each team's game count, which indicates which name is the typo."""
    game_counts = explode_game_sides(games, "team_id").groupBy("team_id").count()
    pairs = find_single_edit_pairs(teams)
    for side in "ab":
        pairs = attach(
            pairs,
            game_counts.toDF(f"team_id_{side}", f"games_{side}"),
            [f"team_id_{side}"],
            "left",
        )
    return pairs.fillna(0, ["games_a", "games_b"])
