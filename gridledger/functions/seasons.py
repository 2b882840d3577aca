"""Column expressions for ordering, grouping and filtering games by season and week.

Stored dates are often placeholders, so they are not a reliable sort key. Games are instead ordered by season
year, season type (regular season first), week (unknown weeks last), and game id.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.domain import POST_SEASON

GAME_ORDER = ["season_year", "matchday", "game_id"]

_UNKNOWN_WEEK_SORT_KEY = 2**31
_POST_SEASON_OFFSET = 2**33


def matchday() -> Column:
    """Return a numeric sort key for the weeks of a season year. The value is only meaningful for ordering."""
    return F.expr(
        f"if(season_type = '{POST_SEASON}', {_POST_SEASON_OFFSET}, 0) + nvl(week_number, {_UNKNOWN_WEEK_SORT_KEY})"
    )


def decade() -> Column:
    """Round the season year down to a multiple of ten."""
    return F.expr("season_year - pmod(season_year, 10)")


def year_in(column: str, years: Iterable[int]) -> Column:
    """Build a `column IN (years)` predicate that supports partition and row group pruning."""
    years_sql = ", ".join(str(int(year)) for year in sorted(set(years)))
    return F.expr(f"{column} IN ({years_sql})" if years_sql else "false")
