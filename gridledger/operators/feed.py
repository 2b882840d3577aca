"""Flatten responses from the results feed and report on the coverage of landed data.

JSON parsing is the expensive part of every feed job. Jobs that read the feed twice, once for its
events and once for the years that have landed, use `parse_feed` so that it is only parsed once.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import EXTRACTED_SEASONS, FEED_EVENT_LIMIT
from gridledger.functions.parsing import parse_integer
from gridledger.functions.rounds import headline_round
from gridledger.functions.seasons import year_in
from gridledger.sources.scratch import materialize

FEED_ORDER = ["calendar_year", "payload_id", "event_index"]

# The feed quotes numbers inconsistently, so every leaf field is read as a string.
_EVENT_SCHEMA = """struct<
    id: string,
    date: string,
    season: struct<year: string, slug: string>,
    week: struct<number: string>,
    competitions: array<struct<
        competitors: array<struct<team: struct<displayName: string>, score: string>>,
        notes: array<struct<type: string, headline: string>>>>>"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Skips strings, punctuation and plain integers, then captures a number in a JSON value position.
_NONCANONICAL_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]*+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def parse_documents(scoreboards: DataFrame) -> DataFrame:
    """Parse each response's `body` into a `state` (failed, unreadable or usable) and its `events`.

    Spark stops reading after the first JSON value. To detect trailing content, the body is wrapped in an
    envelope whose final `seal` field is only reached if nothing follows the document. That field holds the
    body's MD5 digest, so the body cannot forge it. Unquoted numbers that Spark would reformat, such as 24.50,
    are quoted first.
    """
    normalized_body = F.regexp_replace("body", _NONCANONICAL_NUMBER_PATTERN, '$1"$2"')
    envelope_json = F.concat(
        F.lit('{"values":['),
        normalized_body,
        F.lit('],"seal":"'),
        F.md5("body"),
        F.lit('"}'),
    )
    schema = f"values array<struct<events: array<{_EVENT_SCHEMA}>>>, seal string, error string"
    envelope = F.from_json(
        F.when(F.col("http_status") == 200, envelope_json), schema, _STRICT_JSON_OPTIONS
    )
    is_usable = (
        "seal = digest AND error IS NULL AND size(values) = 1 AND values[0] IS NOT NULL"
    )
    metadata_columns = ["payload_id", "calendar_year", "fetched_at", "http_status"]
    # The `inline` generator stops the optimizer from duplicating `from_json` in every filter that uses its result.
    parsed_responses = scoreboards.withColumn("digest", F.md5("body")).select(
        *metadata_columns, "digest", F.inline(F.array(envelope))
    )
    return parsed_responses.selectExpr(
        *metadata_columns,
        f"CASE WHEN http_status <> 200 THEN 'failed' WHEN {is_usable} THEN 'usable' ELSE 'unreadable' END AS state",
        f"if({is_usable}, values[0].events, NULL) AS events",
    )


def flatten_feed(scoreboards: DataFrame) -> DataFrame:
    """Return one row per event, plus one with a null `event_index` for each response without usable events.

    Only an event's first competition is used. Its first competitor is the home team and its second the away team.
    """
    events = parse_documents(scoreboards).selectExpr(
        "*", "posexplode_outer(events) AS (event_index, event)"
    )
    competition_expr = "get(event.competitions, 0)"
    home_expr, away_expr = (
        f"get({competition_expr}.competitors, {index})" for index in (0, 1)
    )
    return events.select(
        *FEED_ORDER,
        "fetched_at",
        "http_status",
        "state",
        F.col("event.id").alias("event_key"),
        F.col("event.date").alias("event_date"),
        parse_integer(F.col("event.season.year")).alias("season_year"),
        F.col("event.season.slug").alias("season_type"),
        parse_integer(F.col("event.week.number")).alias("week_number"),
        F.expr(f"{home_expr}.team.displayName AS home_team"),
        F.expr(f"{away_expr}.team.displayName AS away_team"),
        F.expr(f"{home_expr}.score AS home_score"),
        F.expr(f"{away_expr}.score AS away_score"),
        headline_round(F.expr(f"{competition_expr}.notes")).alias("headline_round"),
    )


def get_calendar_years(years: Collection[int]) -> set[int]:
    """Return the calendar years that the given seasons span: each season year and the following year."""
    return {*years, *(year + 1 for year in years)}


def filter_responses_by_season(
    scoreboards: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return the responses that may contain games from the given seasons."""
    return scoreboards.filter(year_in("calendar_year", get_calendar_years(years)))


def parse_feed(
    scoreboards: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Materialize the output of `flatten_feed`. If `years` is given, only read responses relevant to those seasons."""
    return materialize(
        flatten_feed(
            scoreboards
            if years is None
            else filter_responses_by_season(scoreboards, years)
        )
    )


def get_landed_seasons(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Return the distinct seasons in `years` that have a usable document for their own calendar year."""
    usable_feed = feed.filter("state = 'usable'").filter(
        year_in("calendar_year", years)
    )
    return usable_feed.selectExpr("calendar_year AS season_year").distinct()


def rejected_documents(feed: DataFrame) -> DataFrame:
    """Return the responses that failed or could not be parsed."""
    return feed.filter("state <> 'usable'").select(
        "payload_id", "calendar_year", "http_status", "state"
    )


def compute_coverage(
    scoreboards: DataFrame, years: Collection[int] = EXTRACTED_SEASONS
) -> DataFrame:
    """Compute response metrics per calendar year, and whether that year's season can be fully extracted."""
    metric_exprs = {
        "documents": "count(*)",
        "failed": "count_if(state = 'failed')",
        "unreadable": "count_if(state = 'unreadable')",
        "usable": "count_if(state = 'usable')",
        "events": "sum(array_size(events))",
        "full_documents": f"count_if(array_size(events) >= {FEED_EVENT_LIMIT})",
    }
    yearly_metrics = (
        parse_documents(scoreboards)
        .groupBy("calendar_year")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
    )
    expected_years = (
        scoreboards.sparkSession.range(min(years), max(years) + 2)
        .selectExpr("int(id) AS calendar_year")
        .filter(year_in("calendar_year", get_calendar_years(years)))
    )
    season_state = F.expr("""CASE WHEN usable = 0 THEN 'missing'
                WHEN lead(usable) OVER (ORDER BY calendar_year) = 0 THEN 'partial'
                ELSE 'complete' END""")
    coverage = expected_years.join(yearly_metrics, "calendar_year", "full").fillna(0)
    return coverage.withColumn(
        "season_state", F.when(year_in("calendar_year", years), season_state)
    )


def get_latest_events(scoreboards: DataFrame) -> DataFrame:
    """Return the latest version of each event that has an id, and flag whether its score was ever revised."""
    value_columns = ["payload_id", "home_team", "away_team", "home_score", "away_score"]
    return (
        flatten_feed(scoreboards)
        .filter("event_key IS NOT NULL")
        .groupBy("event_key")
        .agg(
            F.max_by(
                F.struct(*value_columns),
                F.struct("fetched_at", "payload_id", "event_index"),
            ).alias("newest"),
            F.count("*").alias("versions"),
            F.expr(
                "min(struct(home_score, away_score)) <> max(struct(home_score, away_score)) AS score_revised"
            ),
        )
        .select("event_key", "newest.*", "versions", "score_revised")
    )
