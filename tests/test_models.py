"""Tests for the models against brute-force fits on synthetic loans, and on held-out loans from the sample data."""

from datetime import date
from unittest import mock

import numpy as np
import pytest

from loanlake.features.queries import application_time_features
from loanlake.models import (
    challenger,
    explain,
    income,
    logistic,
    queries,
    scoring,
    segments,
    tuning,
)
from loanlake.models.scorecard import Scorecard, Term, fit_scorecard
from loanlake.plans.layers import Layers
from loanlake.sources.feeds import CLICKSTREAM
from tests.deliveries import write_rows
from tests.rows import (
    JULY,
    JUNE,
    feature,
    collect_sorted,
    loan_row,
    get_executed_plan,
    table,
)

FEATURES = ("strong", "holed", "constant", "outlying")
NUM_LOANS = 400


@pytest.fixture(scope="module")
def book() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    values = rng.normal(size=(NUM_LOANS, len(FEATURES)))
    labels = (
        rng.random(NUM_LOANS) < 1 / (1 + np.exp(1 - 2 * values[:, 0] + values[:, 1]))
    ).astype(int)
    values[rng.random(NUM_LOANS) < 0.3, 1] = np.nan
    values[:, 2] = 0.1
    values[0, 3] = 1e6
    return {
        "values": values,
        "labels": labels,
        "months": rng.integers(1, 13, NUM_LOANS),
    }


@pytest.fixture
def applications(spark, book):
    rows = [
        (
            f"L{i:03}",
            date(2023, int(month), 1),
            int(label),
            *(None if np.isnan(value) else value for value in values),
        )
        for i, (values, label, month) in enumerate(zip(*book.values()))
    ]
    schema = "loan_id string, loan_start_date date, label int, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    return table(spark, schema, rows)


def compute_reference_log_odds(
    book: dict, training_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Return every loan's log odds of default after a long gradient descent fit on the training loans."""
    training_values = book["values"][training_mask]
    scales = np.where(
        np.nanmin(training_values, 0) < np.nanmax(training_values, 0),
        np.nanstd(training_values, 0, ddof=1),
        np.inf,
    )
    design_matrix = np.column_stack(
        [
            np.ones(NUM_LOANS),
            np.nan_to_num((book["values"] - np.nanmean(training_values, 0)) / scales),
        ]
    )
    x_train = design_matrix[training_mask]
    y_train = book["labels"][training_mask]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-x_train @ weights)) - y_train
        weights -= 0.9 * (
            errors @ x_train / len(x_train) + penalty * np.r_[0, weights[1:]]
        )
    return design_matrix @ weights


def compute_pairwise_auc(scored_df) -> float:
    holdout_pdf = scored_df.where("NOT in_training").toPandas()
    bad_scores, good_scores = (
        holdout_pdf.default_probability[holdout_pdf.label == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2


def test_scorecard_matches_reference_fit_and_round_trips_through_json(
    spark, tmp_path, book, applications
):
    scorecard = fit_scorecard(applications.repartition(3), FEATURES)
    path = str(tmp_path / "scorecard.json")
    scorecard.save(spark, path)
    assert Scorecard.load(spark, path) == scorecard
    probabilities = [
        probability
        for _, probability in collect_sorted(
            scorecard.score(applications), "loan_id", "default_probability"
        )
    ]
    log_odds = compute_reference_log_odds(book, np.full(NUM_LOANS, True), 0.01)
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-8)


def test_separable_data_yields_finite_weights(spark):
    df = table(spark, "label int, x double", [(0, -1.0)] * 200 + [(1, 50.0)])
    probabilities = dict(
        collect_sorted(
            fit_scorecard(df, ["x"], 1e-6).score(df), "label", "default_probability"
        )
    )
    assert 0 < probabilities[0] < 0.001 and 0.999 < probabilities[1] < 1


def test_single_class_training_yields_null_scores(tmp_path, applications):
    good_loans_df = applications.where("label = 0")
    for model in fit_scorecard(good_loans_df, FEATURES), challenger.train_challenger(
        good_loans_df, FEATURES, [], [], str(tmp_path)
    ):
        assert (
            collect_sorted(model.score(applications), "default_probability")
            == [(None,)] * NUM_LOANS
        )


def test_each_penalty_is_validated_on_quarter_after_cutoff(book, applications):
    cutoffs = [date(2023, 1, 1), date(2023, 5, 1), date(2023, 9, 1), date(2024, 1, 1)]
    results = tuning.compare_penalties(
        applications, FEATURES, cutoffs, [0.01, 1]
    ).collect()
    assert len(results) == 8
    for cutoff, penalty, training_count, validation_count, log_loss in results:
        months_since_cutoff = book["months"] - cutoff.month - 12 * (cutoff.year - 2023)
        training_mask = months_since_cutoff < 0
        validation_mask = np.isin(months_since_cutoff, range(3))
        assert (training_count, validation_count) == (
            training_mask.sum(),
            validation_mask.sum(),
        )
        if not (training_mask.any() and validation_mask.any()):
            assert log_loss is None
            continue
        log_odds = compute_reference_log_odds(book, training_mask, penalty)
        losses = np.logaddexp(0, np.where(book["labels"], -log_odds, log_odds))
        assert log_loss == pytest.approx(losses[validation_mask].mean())


def test_challenger_learns_nonlinear_relationships(spark, tmp_path):
    rng = np.random.default_rng(9)
    samples = zip(
        rng.normal(size=900).tolist(),
        rng.choice(["safe", "risky", "plain"], 900).tolist(),
    )
    rows = [
        (f"L{i}", int(abs(x) > 1 or job == "risky"), i < 600, x, job)
        for i, (x, job) in enumerate(samples)
    ]
    rows += [("unseen", 0, False, 0.0, "astronaut"), ("blank", 0, False, None, None)]
    loans_df = table(
        spark,
        "loan_id string, label int, in_training boolean, x double, job string",
        rows,
    )

    challenger.train_challenger(
        loans_df.where("in_training"), ["x"], [], ["job"], str(tmp_path)
    )
    scored_df = challenger.Challenger.load(spark, str(tmp_path)).score(loans_df)
    assert scored_df.where("default_probability BETWEEN 0 AND 1").count() == len(rows)
    assert compute_pairwise_auc(scored_df) > 0.95
    assert challenger.area_under_roc(
        scored_df.where("NOT in_training")
    ) == pytest.approx(compute_pairwise_auc(scored_df))


def test_challenger_learns_rare_category_and_is_independent_of_partitioning(
    spark, tmp_path, configure
):
    rows = [
        (f"L{job}-{i}", 0, float(i % 5), f"job{job}")
        for job in range(25)
        for i in range(60)
    ]
    rows += [(f"rare-{i}", 1, float(i % 5), "rarest") for i in range(50)]
    loans_df = table(spark, "loan_id string, label int, x double, job string", rows)

    def train_and_score(parallelism: int) -> list[tuple]:
        configure("spark.sql.shuffle.partitions", str(parallelism))
        with mock.patch.object(
            type(spark.sparkContext), "defaultParallelism", parallelism
        ):
            model_dir = f"{tmp_path}/{parallelism}"
            model = challenger.train_challenger(
                loans_df.repartition(parallelism), ["x"], [], ["job"], model_dir
            )
        return collect_sorted(model.score(loans_df), "job", "default_probability")

    scores = train_and_score(4)
    assert scores == train_and_score(8)
    assert dict(scores)["rarest"] > dict(scores)["job0"] + 0.2


def test_logistic_fit_raises_on_non_convergence(spark):
    examples_df = table(
        spark,
        "sample int, label int, inputs array<double>",
        [(0, 0, [np.nan]), (0, 1, [1.0])],
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        logistic.fit_logistic(examples_df, 1, [logistic.FitSpec(0, 0.01)])


def test_segmentation_raises_on_non_convergence(spark):
    clickstream_df = table(
        spark, "customer_id string, fe_1 double", [("A", 1.0), ("B", 2.0)]
    )
    with pytest.raises(ArithmeticError, match="circle"):
        segments.segment_customers(clickstream_df, unsettled_share=-1)


def test_feature_join_does_not_recompute_labelled_loans(spark, odd_dir):
    assert "loan_daily" not in " ".join(
        application_time_features(spark, odd_dir).inputFiles()
    )
    assert "overdue_amt" not in get_executed_plan(
        application_time_features(spark, odd_dir)
    )


@pytest.fixture
def saved_model(spark, tmp_path):
    path = tmp_path / "model" / "scorecard.json"
    Scorecard(
        (Term("bureau_score", 600.0, 100.0, -1.0), Term("fe_1", 0.0, 1.0, 1.0)), 0.0
    ).save(spark, str(path))
    return path


def test_reports_use_saved_model_without_modifying_it(spark, tmp_path, saved_model):
    data_dir = write_rows(
        tmp_path,
        loans=[loan_row()],
        financials=[feature(month="2023-01-01", bureau_score=400)],
    )
    model_bytes = saved_model.read_bytes()
    model_dir = str(saved_model.parent)
    reasons_df = queries.score_reason_codes(spark, data_dir, model_dir=model_dir)
    assert collect_sorted(reasons_df) == [
        ("L1", 1, "bureau_score", pytest.approx(np.exp(2)))
    ]
    calibration_df = queries.scorecard_calibration(spark, data_dir, model_dir=model_dir)
    assert collect_sorted(calibration_df, "predicted_rate") == [
        (pytest.approx(1 / (1 + np.exp(-2))),)
    ]
    assert saved_model.read_bytes() == model_bytes


def test_unlabelled_loans_are_scored_with_saved_model_without_retraining(
    spark, tmp_path, saved_model
):
    recent_loan_fields = {"installment_num": 2, "loan_start_date": "2023-05-01"}
    loan_rows = [
        loan_row("labelled"),
        loan_row("young", JUNE, customer_id=None, **recent_loan_fields),
        loan_row("young", **recent_loan_fields),
    ]
    loan_rows += [
        loan_row("bare", loan_start_date=None, installment_num=None),
        loan_row(None, **recent_loan_fields),
    ]
    financial_rows = [
        feature(month="2023-05-01", bureau_score=700),
        feature(month=JUNE, bureau_score=300),
    ]
    layers = Layers(
        spark, write_rows(tmp_path, loans=loan_rows, financials=financial_rows)
    )
    model_bytes = saved_model.read_bytes()

    with pytest.raises(FileNotFoundError, match="no scorecard"):
        scoring.score_unlabelled(f"{tmp_path}/untrained", layers, f"{tmp_path}/scores")
    for _ in range(2):
        assert collect_sorted(
            scoring.score_unlabelled(
                str(saved_model.parent), layers, f"{tmp_path}/scores"
            )
        ) == [
            ("bare", None, None, 2, 0.5),
            ("young", "C1", date(2023, 5, 1), 1, pytest.approx(1 / (1 + np.e))),
        ]
    assert saved_model.read_bytes() == model_bytes


def test_scorecard_and_challenger_meet_holdout_auc_thresholds(spark, data_root):
    scorecard_auc = compute_pairwise_auc(
        queries.default_scorecard(spark, f"{data_root}/sf0.01")
    )
    assert scorecard_auc > 0.6
    assert (
        compute_pairwise_auc(
            queries.default_challenger_model(spark, f"{data_root}/sf0.01")
        )
        > scorecard_auc - 0.05
    )


def test_calibration_compares_predicted_and_observed_rates_per_grade(spark):
    rows = [
        (True, 0.5, 1),
        (True, 0.5, 1),
        (True, 0.5, 1),
        (True, 0.5, 0),
        (False, 0.1, 1),
        (False, None, 1),
    ]
    scored_df = table(
        spark, "in_training boolean, default_probability double, label int", rows
    )
    assert collect_sorted(explain.compute_calibration(scored_df)) == [
        (False, "D", 1, 1, 0.1, 1.0, pytest.approx(3.0)),
        (True, "F", 4, 3, 0.5, 0.75, 1.0),
    ]


def test_reason_codes_are_features_that_increase_odds_most(spark):
    scorecard = Scorecard(
        (
            Term("a", 0.0, 1.0, 1.0),
            Term("b", 10.0, 2.0, -1.0),
            Term("c", 0.0, 1.0, 0.5),
        ),
        -2.0,
    )
    rows = [
        ("all_against", 1.0, 4.0, 1.0),
        ("none_against", -1.0, 10.0, None),
        ("one_against", None, 12.0, 4.0),
    ]
    loans_df = table(spark, "loan_id string, a double, b double, c double", rows)
    assert collect_sorted(
        explain.compute_reason_codes(loans_df, scorecard, places=2)
    ) == [
        ("all_against", 1, "b", pytest.approx(np.exp(3))),
        ("all_against", 2, "a", pytest.approx(np.exp(1))),
        ("one_against", 1, "c", pytest.approx(np.exp(2))),
    ]


def assert_valid_segments(clickstream_df) -> None:
    by_customer = (
        clickstream_df.drop("snapshot_date").toPandas().dropna().groupby("customer_id")
    )
    segments_pdf = (
        segments.segment_customers(clickstream_df)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert segments_pdf.month_count.to_dict() == by_customer.size().to_dict()

    profiles = by_customer.mean().to_numpy()
    assignments = segments_pdf.segment.to_numpy()
    segment_ids = np.unique(assignments)
    assert set(segment_ids) <= set(range(5)) and len(segment_ids) == min(
        5, len(np.unique(profiles, axis=0))
    )
    centroids = np.array(
        [profiles[assignments == segment].mean(0) for segment in segment_ids]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[
        np.arange(len(assignments)), np.searchsorted(segment_ids, assignments)
    ]
    assert segments_pdf.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances > distances.min(1) + 1e-9).mean() <= 0.01
    for feature_values in profiles.T:
        groups = np.array_split(
            profiles[np.argsort(feature_values, kind="stable")], min(5, len(profiles))
        )
        assert (
            assigned_distances.sum()
            <= sum(((group - group.mean(0)) ** 2).sum() for group in groups) + 1e-6
        )


def test_segmentation_converges_and_is_no_worse_than_single_feature_splits(
    spark, odd_dir
):
    assert_valid_segments(Layers(spark, odd_dir).silver(CLICKSTREAM))


@pytest.mark.parametrize(
    "levels",
    [[0] * 60 + [1, 2, 3, 1000], [1, 1, 7]],
    ids=["mostly_idle", "two_profiles"],
)
def test_segmentation_uses_as_many_segments_as_distinct_profiles_allow(spark, levels):
    rows = [(f"C{i:02}", JULY, float(level), 0.1) for i, level in enumerate(levels)]
    rows += [(None, JULY, 5.0, 5.0), ("C00", JUNE, None, 5.0)]
    assert_valid_segments(
        table(
            spark,
            "customer_id string, snapshot_date date, fe_1 double, fe_2 double",
            rows,
        )
    )


def get_imputed_incomes(spark, rows: list[tuple]) -> list[tuple]:
    schema = "customer_id int, snapshot_date date, " + ", ".join(
        f"{name} double" for name in income.INCOME_COLUMNS
    )
    financials_df = table(
        spark, schema, [(i, JULY, *row) for i, row in enumerate(rows)]
    )
    return [row[2:] for row in collect_sorted(income.impute_incomes(financials_df))]


def test_only_missing_incomes_with_positive_predictors_are_imputed(spark):
    training_rows = [
        (3 * expense * limit**2, expense, limit)
        for expense, limit in [(1, 1), (2, 1), (1, 2), (5, 3)]
    ]
    test_rows = [(None, 10, 10), (None, 0, 10), (-5, 1, 1)]
    assert get_imputed_incomes(spark, training_rows + test_rows)[4:] == [
        (pytest.approx(3000), True),
        (None, False),
        (-5, False),
    ]


def test_imputation_is_skipped_for_collinear_predictors(spark):
    training_rows = [(10, 1, 3), (30, 2, 6), (20, 7, 21)]
    assert get_imputed_incomes(spark, [*training_rows, (None, 1, 1)])[-1] == (
        None,
        False,
    )
