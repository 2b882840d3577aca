"""Test that approximate query results stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from gridledger.operators.bundles import parse_records
from gridledger.operators.enrich import enriched_games, scored
from gridledger.operators.screening import build_bloom_filter
from gridledger.queries import quality, scorelines
from gridledger.sources.tables import Tables
from tests.rows import values


@pytest.fixture(params=["medium_dir", "unruly_dir"])
def tables(spark, request) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    games_by_period = defaultdict(list)
    for game in enriched_games(tables.star()).collect():
        for period in [
            ("season", game.season_year),
            ("decade", game.season_year // 10 * 10),
            ("all", 0),
        ]:
            games_by_period[period].append(
                (
                    (game.home_score, game.away_score),
                    (game.home_team_id, game.away_team_id),
                )
            )

    def expected_distinct_count(pairs):
        return pytest.approx(
            len({pair for pair in pairs if None not in pair}), rel=0.05, abs=3
        )

    assert values(
        scorelines.approx_distinct_scorelines_and_matchups(spark, tables.folder)
    ) == [
        (*period, len(games), *map(expected_distinct_count, zip(*games)))
        for period, games in sorted(games_by_period.items())
    ]


def test_approx_quantiles_are_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for game in scored(enriched_games(tables.star())).collect():
        period = (game.season_year // 10 * 10, game.round_name)
        groups[(*period, "points")].append(game.home_score + game.away_score)
        groups[(*period, "margin")].append(abs(game.home_score - game.away_score))
    rows = values(scorelines.approx_score_quantiles(spark, tables.folder))
    assert [row[:4] for row in rows] == sorted(
        (*group_key, len(samples)) for group_key, samples in groups.items()
    )
    for row in rows:
        samples = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in samples
            assert (samples < estimate).sum() <= (quantile + 0.005) * len(samples) + 1
            assert (samples <= estimate).sum() >= (quantile - 0.005) * len(samples) - 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    key_columns = [
        "season_year",
        "season_type",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    ]
    stored_keys = set(values(scored(enriched_games(tables.star())), *key_columns))
    records = values(
        parse_records(tables.read("bundle_games")), "record_id", *key_columns
    )
    results = values(
        quality.approx_already_stored(spark, tables.folder), "record_id", "maybe_stored"
    )
    assert [result[0] for result in results] == [record[0] for record in records]
    predictions_by_membership = defaultdict(list)
    for record, (_, maybe_stored) in zip(records, results):
        predictions_by_membership[record[1:] in stored_keys].append(maybe_stored)
    assert set(predictions_by_membership[True]) == {True}
    assert (
        sum(predictions_by_membership[False])
        <= 0.01 * len(predictions_by_membership[False]) + 2
    )


def test_bloom_filter_is_compact(tables):
    assert (
        build_bloom_filter(tables.star()).count()
        <= tables.read("games").count() / 40 + 1
    )
