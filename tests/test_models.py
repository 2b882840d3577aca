"""Evaluate the models on held-out data."""

import json
from dataclasses import replace
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.models import live_odds, outcomes
from gridledger.models.form import FORM_FEATURES, build_form_features
from gridledger.models.renames import suggest_aliases
from gridledger.models.typos import rank_typos
from gridledger.operators.enrich import scored, with_season
from gridledger.operators.scorelines import scoreline_counts
from gridledger.plans import training
from gridledger.queries import forecasts
from gridledger.sources.scratch import materialize
from gridledger.sources.tables import Tables
from tests.rows import aliases, game, poll, seasons, teams, values


@pytest.fixture
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


@pytest.fixture
def league(tables):
    return tables.star(), tables.read("team_aliases")


@pytest.fixture
def games(tables):
    return with_season(tables.read("games"), tables.read("seasons"))


@pytest.fixture
def results(games) -> pd.DataFrame:
    return scored(games).select("game_id", "season_year", *SCORELINE_COLUMNS).toPandas()


def read_saved_report(output_dir: Path) -> dict:
    return json.loads(
        "".join(file.read_text() for file in output_dir.glob("report/*.json"))
    )


def compute_auc(positive_scores: pd.Series, negative_scores: pd.Series) -> float:
    return np.searchsorted(np.sort(negative_scores), positive_scores).mean() / len(
        negative_scores
    )


def test_home_win_model_outperforms_base_rate(league, games, results, tmp_path):
    predictions = training.train_home_win(*league, str(tmp_path)).toPandas()
    assert sorted(predictions.game_id) == values(
        games.where("season_year >= 2020"), "game_id"
    )
    results["won"] = results.home_score > results.away_score
    holdout = results.merge(predictions)

    def log_loss(probability):
        return -np.log(np.where(holdout.won, probability, 1 - probability)).mean()

    loss = log_loss(holdout.home_win_chance)
    baseline_loss = log_loss(results[results.season_year < 2020].won.mean())
    assert loss <= 0.98 * baseline_loss
    expected_report = {
        "games": len(holdout),
        "log_loss": loss,
        "baseline_log_loss": baseline_loss,
    }
    assert read_saved_report(tmp_path) == pytest.approx(expected_report)
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    reloaded_predictions = outcomes.predict_home_win(
        saved_model, outcomes.Examples.split(*league, outcomes.WIN_FEATURES).held_out
    )
    assert values(reloaded_predictions, "home_win_chance") == pytest.approx(
        sorted(predictions.home_win_chance)
    )


def test_score_model_outperforms_mean_baseline(league, results, tmp_path):
    holdout = results.merge(training.train_scores(*league, str(tmp_path)).toPandas())
    mae = np.abs(
        holdout[SCORELINE_COLUMNS].values
        - holdout[["expected_home", "expected_away"]].values
    ).mean()
    baseline_mae = np.abs(
        holdout[SCORELINE_COLUMNS]
        - results[results.season_year < 2020][SCORELINE_COLUMNS].mean()
    ).values.mean()
    assert mae <= 0.98 * baseline_mae
    assert list(read_saved_report(tmp_path).values()) == pytest.approx(
        [len(holdout), mae, baseline_mae]
    )


def test_form_features_do_not_leak_current_or_future_seasons(league, games):
    star, aliases_df = league

    def compute_2021_form(games_df):
        features_df = build_form_features(replace(star, games=games_df), aliases_df)
        return np.array(
            values(features_df.where("season_year = 2021"), "game_id", *FORM_FEATURES)
        )

    masked_df = games.withColumn(
        "home_score", F.expr("if(season_year >= 2021, NULL, home_score)")
    )
    np.testing.assert_allclose(
        compute_2021_form(masked_df), compute_2021_form(games), atol=1e-12
    )


def test_form_features_use_all_prior_seasons_and_uncapped_scores(make_tables):
    def compute_2020_form(points):
        game_rows = [
            game(1, score=(points, 0), year=2013),
            game(2, score=(0, 3), year=2019),
            game(3, score=(None, 0)),
        ]
        tables = make_tables(
            games=game_rows,
            teams=teams("Auks", "Bees"),
            seasons=seasons(2013, 2019, 2020),
        )
        return (
            build_form_features(tables.star(), tables.aliases())
            .where("game_id = 3")
            .first()
        )

    form_at_70 = compute_2020_form(70)
    form_at_90 = compute_2020_form(90)
    assert form_at_70.home_winning == pytest.approx((0.6**7 - 0.6) / (0.6**7 + 0.6 + 8))
    assert form_at_90.home_offence > form_at_70.home_offence


@pytest.mark.parametrize(
    "history", [[], [game(game_id, year=2019) for game_id in range(30)]]
)
def test_predictions_stay_in_range_with_limited_training_data(
    spark, make_tables, history
):
    unseen_game = game(99, home=3, away=4, score=(None, None))
    data_dir = make_tables(
        games=[*history, unseen_game], teams=teams(*"ABCD"), seasons=seasons(2019, 2020)
    ).folder
    (probability,) = values(
        forecasts.predict_home_win(spark, data_dir), "home_win_chance"
    )
    (predicted_scores,) = values(
        forecasts.predict_game_scores(spark, data_dir), "expected_home", "expected_away"
    )
    assert 0 < probability < 1
    assert all(0 <= score < 100 for score in predicted_scores)


def test_scoreline_odds_generalize_to_holdout_seasons(spark, medium_dir, results):
    odds = (
        forecasts.forecast_scoreline_odds(spark, medium_dir)
        .toPandas()
        .set_index(SCORELINE_COLUMNS)
    )
    train_counts, holdout_counts = (
        results[mask].value_counts(SCORELINE_COLUMNS).reindex(odds.index, fill_value=0)
        for mask in (results.season_year < 2020, results.season_year >= 2020)
    )
    assert len(odds) == 101 * 101
    assert odds.past_games.equals(train_counts)
    assert odds.chance.min() > 0
    assert odds.chance.sum() == pytest.approx(1, abs=1e-9)
    laplace_baseline = (train_counts + 1) / (train_counts + 1).sum()
    assert np.average(-np.log(odds.chance), weights=holdout_counts) < np.average(
        -np.log(laplace_baseline), weights=holdout_counts
    )
    assert (
        compute_auc(
            odds.chance[(train_counts == 0) & (holdout_counts > 0)],
            odds.chance[(train_counts == 0) & (holdout_counts == 0)],
        )
        > 0.85
    )


def test_season_clusters_have_low_within_cluster_variance(spark, medium_dir):
    clusters = forecasts.cluster_franchise_seasons(spark, medium_dir).toPandas()
    features = clusters[["win_rate", "mean_for", "mean_against"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(clusters.cluster_no).transform(
        "mean"
    )
    assert set(clusters.cluster_no) == set(range(5))
    assert (residuals.values**2).sum() <= 0.38 * (standardized.values**2).sum()


def test_injected_typos_are_detected_and_corrected(league, games):
    star, aliases_df = league
    # Inject synthetic typos by appending a 1 to the home score.
    original_scores = dict(
        values(
            scored(games).where("home_score IN (17, 24, 31)"), "game_id", "home_score"
        )[::100]
    )
    mistyped_score = F.when(
        F.col("game_id").isin(*original_scores), F.expr("home_score * 10 + 1")
    ).otherwise(F.col("home_score"))
    star = replace(star, games=games.withColumn("home_score", mistyped_score))
    ranked = rank_typos(star, aliases_df).toPandas().sort_values("suspicion_rank")
    assert list(ranked.suspicion_rank) == list(range(1, scored(games).count() + 1))
    assert ranked.typo_chance.is_monotonic_decreasing
    flagged = ranked[ranked.typo_chance > 0.5]
    assert (
        original_scores.items()
        <= dict(zip(flagged.game_id, flagged.suggested_score)).items()
    )
    assert not (
        flagged.home_score.between(0, 60) & flagged.away_score.between(0, 60)
    ).any()


def test_transposed_digits_rank_high_and_are_corrected(league, games):
    star, aliases_df = league
    # Inject synthetic typos by transposing the two digits of the home score.
    original_scores = dict(
        values(
            scored(games).where("home_score IN (16, 17, 27, 28, 38)"),
            "game_id",
            "home_score",
        )[::200]
    )
    transposed_score = F.when(
        F.col("game_id").isin(*original_scores),
        F.expr("int(reverse(string(home_score)))"),
    )
    star = replace(
        star,
        games=games.withColumn(
            "home_score", transposed_score.otherwise(F.col("home_score"))
        ),
    )
    ranked = rank_typos(star, aliases_df).toPandas()
    injected_typos = ranked[ranked.game_id.isin(original_scores)]
    assert (injected_typos.suspicion_rank <= 0.02 * len(ranked)).mean() >= 0.9
    assert (
        injected_typos.suggested_score == injected_typos.game_id.map(original_scores)
    ).mean() >= 0.7


def test_live_probability_matches_brute_force_and_predicts_new_scorelines(tables):
    in_progress_df = materialize(
        live_odds.get_in_progress_polls(
            tables.read("score_polls"), tables.read("poll_clocks")
        )
    )
    history_df = materialize(scoreline_counts(tables.read("games")))
    remaining_points_df = materialize(
        live_odds.fit_remaining_points(in_progress_df, history_df)
    )
    predictions = (
        live_odds.new_scoreline_chance(in_progress_df, remaining_points_df, history_df)
        .where("final IS NOT NULL")
        .collect()
    )

    seen_scorelines = set(values(history_df, *SCORELINE_COLUMNS))
    model_rows = values(remaining_points_df)
    for prediction in predictions[::100]:
        points_pmf = [
            row[2:]
            for row in model_rows
            if row[:2] == (prediction.week, prediction.stage)
        ]
        final_scores = (
            (prediction.home_score + home, prediction.away_score + away, p * q)
            for home, p in points_pmf
            for away, q in points_pmf
        )
        expected = sum(
            probability
            for home, away, probability in final_scores
            if (home, away) not in seen_scorelines
        )
        assert prediction.new_scoreline_chance == pytest.approx(expected, abs=1e-8)

    probability = pd.Series(
        [prediction.new_scoreline_chance for prediction in predictions]
    )
    is_new = pd.Series(
        [tuple(prediction.final) not in seen_scorelines for prediction in predictions]
    )
    assert compute_auc(probability[is_new], probability[~is_new]) > 0.7
    assert ((probability - is_new) ** 2).mean() < is_new.var(ddof=0)


def test_live_model_trains_only_on_prior_games_with_uncapped_remaining_points(
    spark, make_tables
):
    def predict_probabilities(*final_scores):
        """Return the ten-hour predictions for weekly games polled at kickoff (0-0), ten hours in (0-0) and at the end."""
        polls = [
            poll(
                3 * event_id + poll_index,
                event_id * 7 * 24 * 60 + minute,
                score,
                event_id,
                completed=poll_index == 2,
            )
            for event_id, final_score in enumerate(final_scores)
            for poll_index, (minute, score) in enumerate(
                [(0, (0, 0)), (600, (0, 0)), (610, final_score)]
            )
        ]
        tables = make_tables(games=[game(1, score=(0, 0))], score_polls=polls)
        predictions_df = forecasts.live_new_scoreline_chance(
            spark, tables.folder
        ).where("minutes_played = 600")
        return [
            probability
            for _, probability in values(
                predictions_df, "event_id", "new_scoreline_chance"
            )
        ]

    assert predict_probabilities((0, 0), (0, 0), (0, 0)) == [0, 0, 0]
    # Three observations of 0 remaining points (including the prior) versus two of 90.
    assert predict_probabilities((0, 0), (90, 90), (3, 3)) == [
        0,
        0,
        pytest.approx(1 - (3 / 5) ** 2),
    ]


def test_holdout_aliases_are_suggested(tables):
    aliases_df = tables.read("team_aliases")
    stored_names = set(values(tables.read("teams"), "team_name"))
    holdout_aliases = {
        old: new
        for old, new in values(aliases_df)
        if old != new and {old, new} <= stored_names
    }
    suggestions = dict(
        values(
            suggest_aliases(tables.star(), aliases_df.limit(0)), "old_name", "new_name"
        )
    )
    assert len(holdout_aliases.items() & suggestions.items()) >= 0.7 * len(
        holdout_aliases
    )

    def get_alias_chain(name: str) -> set[str]:
        names = [name]
        while (name := holdout_aliases.get(name, name)) not in names:
            names.append(name)
        return set(names)

    # The alias table omits most misspellings, so near-identical names also count as the same franchise.
    def is_same_franchise(old: str, new: str) -> bool:
        is_similar = SequenceMatcher(None, old.lower(), new.lower()).ratio() > 0.9
        return is_similar or bool(get_alias_chain(old) & get_alias_chain(new))

    assert sum(
        is_same_franchise(*name_pair) for name_pair in suggestions.items()
    ) >= 0.75 * len(suggestions)


def test_suggestions_respect_existing_aliases(make_tables):
    team_rows = teams(
        "Auks", "Bees", "Crows", "Old Town Dabs", "Dabs City", "auks.", "Crowz", "Beas"
    )
    matchups = [
        (team_id, opponent_id, year)
        for team_id, year in [(4, 2019), (5, 2020)]
        for opponent_id in (1, 2, 3)
    ]
    games = [
        game(game_id, home, away, year=year)
        for game_id, (home, away, year) in enumerate(matchups)
    ]
    tables = make_tables(
        games=games,
        teams=team_rows,
        seasons=seasons(2019, 2020),
        team_aliases=aliases({"Beas": "Bees", "Crows": "Rooks"}),
    )
    assert values(
        suggest_aliases(tables.star(), tables.read("team_aliases")),
        "old_name",
        "new_name",
        "kind",
    ) == [
        ("Crowz", "Rooks", "misspelling"),
        ("Old Town Dabs", "Dabs City", "rename"),
        ("auks.", "Auks", "misspelling"),
    ]
