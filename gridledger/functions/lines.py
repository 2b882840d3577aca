"""Text formatting expressions for reports and dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.domain import UNKNOWN_VALUE


def format_result() -> Column:
    """Format a result as `Alpha 20 - 17 Beta`, home team first, with a placeholder for each null."""
    columns = ("home_team", "home_score", "away_score", "away_team")
    home, home_score, away_score, away = (
        F.expr(f"nvl(string({column}), '{UNKNOWN_VALUE}')") for column in columns
    )
    return F.concat_ws(" ", home, home_score, F.lit("-"), away_score, away)


def format_dated_result() -> Column:
    """`2008: Alpha 20 - 17 Beta`."""
    return F.concat_ws(": ", "season_year", format_result())


def format_occurrences() -> Column:
    """`20 - 17: 3 occurrences`."""
    return F.expr("concat(home_score, ' - ', away_score, ': ', games, ' occurrences')")


def format_years(count_col: str) -> Column:
    """Aggregate per-season rows into a string like `2008, 2009, 2009`, repeating each year `count_col` times."""
    years_sql = f"sort_array(collect_list(if({count_col} > 0, struct(season_year, {count_col} AS times), NULL)))"
    repeated_year_sql = (
        "concat(repeat(concat(y.season_year, ', '), int(y.times) - 1), y.season_year)"
    )
    return F.expr(f"array_join(transform({years_sql}, y -> {repeated_year_sql}), ', ')")
