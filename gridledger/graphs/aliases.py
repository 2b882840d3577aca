"""Resolve alias chains to current team names."""

from pyspark.sql import DataFrame

from gridledger.sources.scratch import IterationState


def resolve_chains(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each team's `current_name` transitively, setting `in_loop` if its alias chain reaches a cycle.

    Uses pointer jumping: each iteration replaces a name's target with that target's target, so a chain of n renames
    takes about log2(n) iterations. Once an iteration resolves no new names, the rest are in or lead into a cycle.
    """
    state = IterationState(
        aliases.filter("old_name <> new_name").selectExpr(
            "old_name AS team_name",
            "new_name AS target",
            "1L AS hops",
            "false AS settled",
        )
    )
    prev_unresolved_count = None
    while True:
        next_hops = state.rows.selectExpr(
            "team_name AS target", "struct(target, hops, settled) AS ahead"
        )
        updated_aliases = state.rows.join(next_hops, "target", "left").selectExpr(
            "team_name",
            "nvl(ahead.target, target) AS target",
            "hops + nvl(ahead.hops, 0) AS hops",
            "nvl(ahead.settled, true) AS settled",
        )
        unresolved_count = state.advance(
            updated_aliases, names="count_if(NOT settled)"
        )["names"]
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return teams.join(state.rows, "team_name", "left").selectExpr(
        "team_id",
        "team_name",
        "if(NOT settled, NULL, nvl(target, team_name)) AS current_name",
        "if(NOT settled, NULL, int(nvl(hops, 0))) AS hops",
        "nvl(NOT settled, false) AS in_loop",
    )
