"""Test that the models outperform simple baselines on held-out seasons."""

import math
import time
from collections import Counter
from datetime import date
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest

from matside.models import dual_meets, styles
from matside.plans import prediction
from matside.queries import features_sql
from matside.sources.tables import read_table
from tests.compare import run_sql
from tests.samples import make_dated_matches_df, make_input_df, make_match, with_seq


@pytest.fixture(scope="module", autouse=True)
def examples_are_computed_once_per_table():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prediction, "_examples", cache(prediction._examples))
        yield


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_table(spark, folder, "raw_matches")


@pytest.fixture(scope="module")
def examples(folder):
    sql = f"""SELECT *, (result = 'W')::INT AS won FROM ({features_sql.MATCH_FEATURES})
              WHERE result IN ('W', 'L') AND match_date IS NOT NULL"""
    return pd.DataFrame(run_sql(folder, sql)).set_index("seq").sort_index()


@pytest.fixture(scope="module")
def trained(raw, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    return (
        output_dir,
        prediction.outcome_model(raw, str(output_dir))
        .toPandas()
        .set_index("seq")
        .sort_index(),
    )


def auc(labels, scores):
    wins, losses = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - wins * (wins + 1) / 2) / (wins * losses)


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_outcome_model_outperforms_career_win_rate(spark, examples, trained):
    (output_dir, scored_pdf), test_pdf = trained, examples[examples.season > 2023]
    assert scored_pdf.won.to_dict() == test_pdf.won.to_dict()
    assert scored_pdf.win_probability.between(0, 1, inclusive="neither").all()
    model_auc = auc(scored_pdf.won, scored_pdf.win_probability)
    loss = log_loss(scored_pdf.won, scored_pdf.win_probability)
    assert model_auc > auc(test_pdf.won, test_pdf.career_win_rate)
    assert loss < log_loss(test_pdf.won, examples[examples.season <= 2023].won.mean())
    metrics = spark.read.parquet(str(output_dir / "metrics")).first()
    accuracy = ((scored_pdf.win_probability >= 0.5) == scored_pdf.won).mean()
    assert (metrics.auc, metrics.log_loss, metrics.accuracy) == pytest.approx(
        (model_auc, loss, accuracy), abs=1e-12
    )


def test_contributions_sum_to_log_odds_minus_baseline(raw, trained, tmp_path):
    contributions_pdf = prediction.explain_outcome_model(raw, str(tmp_path)).toPandas()
    by_bout_pdf = contributions_pdf[contributions_pdf.level == "bout"]
    overall_pdf = contributions_pdf[contributions_pdf.level == "overall"]
    probabilities = trained[1].win_probability
    baselines = (
        np.log(probabilities / (1 - probabilities)).to_numpy()
        - by_bout_pdf.groupby("seq").contribution.sum().to_numpy()
    )
    assert baselines.std() < 1e-9
    ranking = (
        by_bout_pdf.groupby("feature").importance.mean().sort_values(ascending=False)
    )
    assert list(overall_pdf.sort_values("place").feature) == list(ranking.index)


def test_backtest_outperforms_baseline(spark, raw, examples, tmp_path):
    results = sorted(prediction.backtest_outcome_model(raw, str(tmp_path)).collect())
    assert [row.season for row in results] == list(range(2022, 2027))
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == sum(
        row.test_rows for row in results
    )
    for row in results:
        train_pdf = examples[examples.season < row.season]
        test_pdf = examples[examples.season == row.season]
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert row.baseline_log_loss == pytest.approx(
            log_loss(test_pdf.won, train_pdf.won.mean())
        )
        assert row.form_accuracy == pytest.approx(
            ((test_pdf.form_differential >= 0) == test_pdf.won).mean()
        )
        assert row.log_loss < row.baseline_log_loss and row.auc > 0.6


def test_bonus_model_outperforms_class_priors(spark, raw, examples, tmp_path):
    scored_rows = prediction.train_bonus_outcome_model(raw, str(tmp_path)).collect()
    bonus_prefix = examples.result_type.isin(["FALL", "TF5", "MD"]).map(
        {True: "bonus_", False: ""}
    )
    outcomes = bonus_prefix + examples.result.map({"W": "win", "L": "loss"})
    assert {row.seq: row.outcome for row in scored_rows} == outcomes[
        examples.season > 2023
    ].to_dict()
    assert all(sum(row[3:]) == pytest.approx(1) for row in scored_rows)
    class_priors = outcomes[examples.season <= 2023].value_counts(normalize=True)
    loss = -np.mean([math.log(row[f"p_{row.outcome}"]) for row in scored_rows])
    assert loss < 0.97 * -np.mean(
        [math.log(class_priors[row.outcome]) for row in scored_rows]
    )
    assert spark.read.parquet(
        str(tmp_path / "metrics")
    ).first().log_loss == pytest.approx(loss)
    assert sum(
        row["count"]
        for row in spark.read.parquet(str(tmp_path / "confusion")).collect()
    ) == len(scored_rows)


def test_pairing_predictions_are_symmetric_and_correlate_with_career_gap(
    spark, folder, raw, tmp_path
):
    cutoff = date(2026, 4, 1)
    pairings_df = read_table(spark, folder, "pairings")
    swapped_df = pairings_df.filter("opponent_id IS NOT NULL").selectExpr(
        "-1 - pairing_id AS pairing_id",
        "bout_date",
        "opponent_id AS wrestler_id",
        "wrestler_id AS opponent_id",
    )
    combined_df = pairings_df.unionByName(swapped_df, allowMissingColumns=True)
    prediction.train_pairing_model(raw, str(tmp_path), cutoff)
    scored_pdf = (
        prediction.score_pairings(combined_df, raw, str(tmp_path), cutoff)
        .toPandas()
        .set_index("pairing_id")
        .sort_index()
    )
    assert (
        len(scored_pdf)
        == 2
        * pairings_df.filter(
            f"opponent_id IS NOT NULL AND bout_date >= DATE '{cutoff}'"
        ).count()
    )
    probabilities = scored_pdf.win_probability.to_numpy()
    assert probabilities + probabilities[::-1] == pytest.approx(1)
    assert scored_pdf.win_probability.corr(scored_pdf.career_gap) > 0.5


def test_predicts_even_odds_without_training_data(spark, tmp_path):
    scored_df = prediction.outcome_model(
        make_input_df(spark, "raw_matches", with_seq([make_match()])), str(tmp_path)
    )
    assert scored_df.first().win_probability == pytest.approx(0.5)


def test_style_clusters_have_low_within_cluster_variance(spark, raw, tmp_path):
    assignments_pdf = prediction.cluster_wrestler_styles(raw, str(tmp_path)).toPandas()
    clusters_pdf = (
        spark.read.parquet(str(tmp_path / "clusters"))
        .toPandas()
        .set_index("cluster_id")
        .sort_index()
    )
    points, centroids = (
        pdf[list(styles.STYLE_COLUMNS)].to_numpy()
        for pdf in (assignments_pdf, clusters_pdf)
    )
    assert (
        clusters_pdf.wrestlers.to_dict() == Counter(assignments_pdf.cluster_id)
        and len(clusters_pdf) == 5
    )
    nearest_cluster_ids = (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == assignments_pdf.cluster_id).mean() >= 0.95
    assert ((points - centroids[assignments_pdf.cluster_id]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("wrestlers", [0, 2])
def test_handles_fewer_wrestlers_than_clusters(spark, wrestlers):
    rows = [
        make_match(wrestler_id=wrestler_id)
        for wrestler_id in range(wrestlers)
        for _ in range(10)
    ]
    assert (
        styles.cluster_styles(make_dated_matches_df(spark, rows)).count() == wrestlers
    )


def test_dual_meet_forecasts(spark, raw, tmp_path):
    cutoff = date(2026, 4, 1)
    prediction.train_pairing_model(raw, str(tmp_path), cutoff)
    forecasts_pdf = prediction.forecast_dual_meets(
        raw, str(tmp_path), 2026, cutoff
    ).toPandas()
    raw_pdf = raw.toPandas()
    assert forecasts_pdf.win_probability.corr(forecasts_pdf.career_gap) > 0.5

    lineups_pdf = raw_pdf[
        (raw_pdf.season == 2026) & raw_pdf.weight_class.isin(dual_meets.WEIGHT_CLASSES)
    ]
    starters = lineups_pdf.groupby(["wrestler_school", "weight_class"]).wrestler_id.agg(
        lambda ids: ids.mode().min()
    )
    meets = dict(list(forecasts_pdf.groupby(["school", "rival_school"])))
    for (school, rival_school), bouts in meets.items():
        assert (
            bouts.set_index("weight_class").wrestler_id.dropna().to_dict()
            == starters[school].to_dict()
        )
        assert (bouts.win_probability[bouts.opponent_id.isna()] == 1).all()
        outcomes = np.array(list(product([0, 1], repeat=len(bouts))))
        probabilities = np.where(
            outcomes, bouts.win_probability, 1 - bouts.win_probability
        ).prod(axis=1)
        assert np.allclose(
            bouts.meet_win_probability,
            probabilities[2 * outcomes.sum(axis=1) > len(bouts)].sum(),
        )
        loss_probability = meets[rival_school, school].meet_win_probability.iloc[0]
        assert np.allclose(
            bouts.meet_win_probability + bouts.meet_tie_probability + loss_probability,
            1,
        )
