"""Jobs that train, evaluate, explain and apply the outcome models, produce forecasts and compare wrestlers."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.models import brackets, dual_meets, outcome, styles
from matside.models.neighbours import find_nearest_wrestlers
from matside.models.ratings import elo_ratings
from matside.operators.features import compute_pairing_features
from matside.operators.metrics import wrestler_snapshot
from matside.operators.prefilter import split_by_repeats
from matside.operators.prepare import clean_matches, dedup_matches, project_matches
from matside.operators.rivalries import deduplicate_decided_bouts
from matside.operators.scoring import DUAL_MEET_SEPARATOR, compute_dual_meet_scores
from matside.operators.skew import get_top_rows
from matside.schemas import MATCH_COLUMNS
from matside.session import run_together
from matside.sources.scratch import materialize
from matside.sources.tables import use_high_compression, write_table

LAST_TRAINING_SEASON = 2023

# Candidate L2 penalties for tuning in a backtest.
_PENALTIES = (outcome.DEFAULT_PENALTY, 0.03)


def _examples(raw: DataFrame) -> DataFrame:
    examples = outcome.labelled_examples(project_matches(raw))
    with use_high_compression(raw.sparkSession):
        return materialize(examples, "examples")


def _split_train_test(
    raw: DataFrame, last_training_season: int
) -> tuple[DataFrame, DataFrame]:
    examples = _examples(raw)
    is_training = F.col("season") <= last_training_season
    return examples.filter(is_training), examples.filter(~is_training)


def _save_and_reload(
    model: LogisticRegressionModel, output: str
) -> LogisticRegressionModel:
    """Save and reload a model, so that results match what downstream users of the saved model will get."""
    model.write().overwrite().save(f"{output}/model")
    return LogisticRegressionModel.load(f"{output}/model")


def outcome_model(
    raw: DataFrame, output: str, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Train on the earlier seasons and score the later ones. Writes ``model``, ``predictions`` and ``metrics``."""
    train, test = _split_train_test(raw, last_training_season)
    scored = outcome.with_win_probability(
        _save_and_reload(outcome.fit(train), output), test
    )
    columns = ("seq", "season", "wrestler_id", "opponent_id", "won", "win_probability")
    predictions = write_table(scored.select(*columns), f"{output}/predictions")
    evaluation_rows = predictions.withColumn(
        "last_training_season", F.lit(last_training_season)
    )
    write_table(
        outcome.evaluate(evaluation_rows, ["last_training_season"]), f"{output}/metrics"
    )
    return predictions


def train_bonus_outcome_model(
    raw: DataFrame, output: str, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Train and score a multiclass :func:`outcome_model` for wins and losses with and without bonus points.

    Also writes the confusion matrix to ``confusion``.
    """
    train, test = _split_train_test(raw, last_training_season)
    model = _save_and_reload(
        outcome.fit(train, "outcome_no", len(outcome.OUTCOMES)), output
    )
    scored = outcome.with_chances(model, test).select(
        "seq", "season", "outcome_no", "chances"
    )
    scored = materialize(scored, "chances")

    class_names = F.lit(list(outcome.OUTCOMES))
    actual = F.get(class_names, "outcome_no").alias("outcome")
    predicted = F.element_at(
        class_names, F.expr("int(array_position(chances, array_max(chances)))")
    ).alias("predicted")
    probabilities = (
        F.get("chances", index).alias(f"p_{name}")
        for index, name in enumerate(outcome.OUTCOMES)
    )
    predictions, *_ = run_together(
        raw.sparkSession,
        lambda: write_table(
            scored.select("seq", "season", actual, *probabilities),
            f"{output}/predictions",
        ),
        lambda: write_table(
            scored.selectExpr("-avg(ln(chances[outcome_no])) AS log_loss"),
            f"{output}/metrics",
        ),
        lambda: write_table(
            scored.groupBy(actual, predicted).count(), f"{output}/confusion"
        ),
    )
    return predictions


def _compute_season_baselines(examples: DataFrame) -> DataFrame:
    """Compute per-season row counts and two baselines: class-prior log loss and the accuracy of predicting by form.

    Includes only seasons whose training data has both wins and losses.
    """
    prior_seasons = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return (
        examples.groupBy("season")
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("sum(won) AS wins"),
            F.expr("avg(int((form_differential >= 0) = (won = 1))) AS form_accuracy"),
        )
        .withColumns(
            {
                "train_rows": F.sum("test_rows").over(prior_seasons),
                "train_wins": F.sum("wins").over(prior_seasons),
            }
        )
        .filter("train_wins > 0 AND train_wins < train_rows")
        .selectExpr(
            "season",
            "train_rows",
            "test_rows",
            "-(wins * ln(train_wins / train_rows) + (test_rows - wins) * ln(1 - train_wins / train_rows)) / test_rows"
            " AS baseline_log_loss",
            "form_accuracy",
        )
    )


def backtest_outcome_model(
    raw: DataFrame, output: str, first_season: int = 2022, last_season: int = 2026
) -> DataFrame:
    """Run a walk-forward backtest, scoring each season with a model trained on all prior seasons.

    Writes ``predictions`` partitioned by season. The penalty is tuned on the season before ``first_season``, which
    is in the training set of every fold.
    """
    spark, examples = raw.sparkSession, _examples(raw)

    def score_fold(season: int, penalty: float) -> DataFrame:
        model = outcome.fit(examples.filter(F.col("season") < season), penalty=penalty)
        scored = outcome.with_win_probability(
            model, examples.filter(F.col("season") == season)
        )
        return scored.select(
            "seq", "season", "won", "win_probability", F.lit(penalty).alias("penalty")
        )

    def score_folds(seasons: Sequence[int], penalties: Sequence[float]) -> DataFrame:
        # Fit sequentially: each fit caches its training rows, and concurrent fits would evict each other's caches.
        return reduce(
            DataFrame.unionByName,
            (
                score_fold(season, penalty)
                for season in seasons
                for penalty in penalties
            ),
        )

    best = (
        outcome.evaluate(score_folds([first_season - 1], _PENALTIES), ["penalty"])
        .orderBy("log_loss")
        .first()
    )
    scored = score_folds(
        range(first_season, last_season + 1),
        [best.penalty if best else outcome.DEFAULT_PENALTY],
    )
    predictions = write_table(scored, f"{output}/predictions", ["season"])
    return _compute_season_baselines(examples).join(
        outcome.evaluate(predictions, ["season"]), "season"
    )


def explain_outcome_model(
    raw: DataFrame, output: str, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Explain the outcome model on the held-out seasons. Writes ``by_bout`` and ``overall``.

    Rows at level ``bout`` give each feature's ``value``, its ``contribution`` to that bout's log-odds and the absolute
    contribution, ``importance``. Rows at level ``overall`` give the mean of each. ``place`` is the rank by importance.
    """
    train, test = _split_train_test(raw, last_training_season)
    contributions = outcome.contributions(outcome.fit(train), train, test)
    with use_high_compression(raw.sparkSession):
        by_bout = write_table(contributions, f"{output}/by_bout")
    metric_columns = ("value", "contribution", "importance")
    means = by_bout.groupBy("feature").agg(
        *(F.avg(name).alias(name) for name in metric_columns)
    )
    ranked = get_top_rows(
        means, [], [F.desc("importance"), "feature"], len(outcome.MODEL_INPUTS), "place"
    )
    overall = write_table(ranked, f"{output}/overall")
    return by_bout.selectExpr("'bout' AS level", "*").unionByName(
        overall.selectExpr("'overall' AS level", "*"), allowMissingColumns=True
    )


def train_pairing_model(raw: DataFrame, output: str, cutoff: date) -> None:
    """Train on every bout before the cutoff and save the model to ``output/model``."""
    outcome.fit(
        _examples(raw).filter(F.col("match_date") < F.lit(cutoff))
    ).write().overwrite().save(f"{output}/model")


def score_pairings(
    pairings: DataFrame, raw: DataFrame, output: str, cutoff: date
) -> DataFrame:
    """Score planned bouts on or after the cutoff with the model in ``output/model``. Writes ``predictions``.

    Each bout is scored from both wrestlers' perspectives and averaged, so swapping sides turns ``p`` into ``1 - p``.
    """
    perspectives = pairings.filter(
        F.isnotnull("opponent_id") & (F.col("bout_date") >= F.lit(cutoff))
    ).selectExpr(
        "pairing_id",
        "bout_date",
        "stack(2, 1, wrestler_id, opponent_id, -1, opponent_id, wrestler_id) AS (side, wrestler_id, opponent_id)",
    )
    features = compute_pairing_features(
        perspectives, project_matches(raw), list(outcome.MODEL_INPUTS)
    )
    predictions = (
        outcome.with_win_probability(
            LogisticRegressionModel.load(f"{output}/model"), features
        )
        .groupBy("pairing_id", "bout_date")
        .agg(
            F.expr("max_by(wrestler_id, side) AS wrestler_id"),
            F.expr("max_by(opponent_id, side) AS opponent_id"),
            F.expr("sum(side * career_win_rate) AS career_gap"),
            F.expr("(1 + sum(side * win_probability)) / 2 AS win_probability"),
        )
    )
    return write_table(predictions, f"{output}/predictions")


def _compute_past_meet_scores(raw: DataFrame) -> DataFrame:
    """Compute the scores of all dual meets. Only potential duplicates are shuffled with all their columns."""
    duals = raw.filter(F.col("event").contains(DUAL_MEET_SEPARATOR)).select(
        "seq", *MATCH_COLUMNS
    )
    duplicate_candidates, unique_rows = split_by_repeats(duals, MATCH_COLUMNS)
    return compute_dual_meet_scores(
        project_matches(dedup_matches(duplicate_candidates).unionByName(unique_rows))
    )


def forecast_dual_meets(
    raw: DataFrame, output: str, season: int, day: date
) -> DataFrame:
    """Forecast a dual meet on ``day`` for each pair of schools with a past dual meet, using the season's starters.

    Bouts are scored with the model in ``output/model``, and an unopposed starter wins with probability 1. Writes
    ``lineups``, the per-bout ``predictions``, and ``forecasts``.
    """
    lineups = write_table(dual_meets.select_starters(raw, season), f"{output}/lineups")
    meets = materialize(_compute_past_meet_scores(raw), "meets")
    bouts = materialize(
        dual_meets.build_planned_bouts(
            lineups, materialize(dual_meets.get_opponent_pairs(meets), "rivals")
        ),
        "bouts",
    )

    join_keys = ["wrestler_id", "opponent_id"]
    pairings = bouts.select(*join_keys).dropna().distinct()
    pairings = pairings.withColumns(
        {"pairing_id": F.struct(*join_keys), "bout_date": F.lit(day)}
    )
    scored = bouts.join(score_pairings(pairings, raw, output, day), join_keys, "left")
    win_probability = F.coalesce(
        "win_probability", F.isnotnull("wrestler_id").cast("double")
    ).alias("win_probability")
    forecasts = dual_meets.with_meet_probabilities(
        scored.select(*bouts.columns, "career_gap", win_probability)
    )
    return write_table(forecasts, f"{output}/forecasts")


def cluster_wrestler_styles(raw: DataFrame, output: str) -> DataFrame:
    """Cluster wrestlers by style, and write each cluster's size and mean to ``output/clusters``."""
    clustered = styles.cluster_styles(clean_matches(raw))
    write_table(styles.summarize_clusters(clustered), f"{output}/clusters")
    return clustered


def forecast_championships(
    raw: DataFrame, output: str, rounds: int = brackets.ROUNDS
) -> DataFrame:
    """Forecast a single-elimination bracket per season and weight class, seeded by Elo rating.

    Writes the advancement probabilities to ``output/championships``.
    """
    ratings = elo_ratings(deduplicate_decided_bouts(project_matches(raw)))
    seeded = brackets.seed_brackets(
        brackets.get_primary_weight_classes(raw), ratings, rounds
    )
    return write_table(
        brackets.compute_advance_probabilities(seeded, rounds),
        f"{output}/championships",
    )


def find_similar_wrestlers(raw: DataFrame, output: str, k: int = 10) -> DataFrame:
    """Write each wrestler's ``k`` nearest neighbours to ``output/similar``.

    Wrestlers are compared on their metrics as of the start of their last match date.
    """
    profiles = wrestler_snapshot(project_matches(raw)).filter("history_matches > 0")
    return write_table(find_nearest_wrestlers(profiles, k=k), f"{output}/similar")
