"""Derive a feed event's round from its week number and headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.domain import (
    CHAMPIONSHIP_ROUND,
    CONFERENCE_CHAMPIONSHIP,
    EARLY_PRO_BOWL_SINCE,
    POST_SEASON,
    POST_SEASON_ROUNDS,
    PRO_BOWL,
    REGULAR_ROUND,
    SUPER_BOWL,
)
from gridledger.functions.labels import first_matching_label

# Round names to match in headlines, in order of precedence.
_HEADLINE_ROUNDS = (SUPER_BOWL, CONFERENCE_CHAMPIONSHIP)


def post_season_round_no(*, era_aware: bool) -> Column:
    """Map an event's week to a 1-based index into `POST_SEASON_ROUNDS`, or null outside post-season weeks 1-5.

    With `era_aware`, weeks 4 and 5 are swapped in seasons where the Pro Bowl precedes the Super Bowl.
    """
    swap_condition = (
        f"season_year >= {EARLY_PRO_BOWL_SINCE} AND week_number >= 4"
        if era_aware
        else "false"
    )
    return F.expr(
        f"CASE WHEN season_type = '{POST_SEASON}' AND week_number BETWEEN 1 AND 5 "
        f"THEN if({swap_condition}, 9 - week_number, week_number) END"
    )


def post_season_round(round_no: Column) -> Column:
    """Return the round name for an index from `post_season_round_no`."""
    return F.try_element_at(F.lit(list(POST_SEASON_ROUNDS)), round_no)


def headline_round(notes: Column) -> Column:
    """Return the round from the last event note that mentions one (case-insensitive), or null if none does."""

    def extract_round(note: Column) -> Column:
        round_name = first_matching_label(
            {name: note["headline"].rlike(f"(?i){name}") for name in _HEADLINE_ROUNDS}
        )
        return F.when(note["type"] == "event", round_name)

    return F.try_element_at(
        F.array_compact(F.transform(notes, extract_round)), F.lit(-1)
    )


def event_round() -> Column:
    """Return an event's round. `headline_round` takes precedence over the week, except in the two bowl weeks."""
    week_round = post_season_round(post_season_round_no(era_aware=True))
    bowl_round = F.when(week_round.isin(SUPER_BOWL, PRO_BOWL), week_round)
    return F.coalesce(bowl_round, "headline_round", week_round, F.lit(REGULAR_ROUND))


def normalize_round_name(round_type: Column) -> Column:
    """Replace the feed's championship round label with the one the store accepts."""
    return F.when(round_type == CONFERENCE_CHAMPIONSHIP, CHAMPIONSHIP_ROUND).otherwise(
        round_type
    )
