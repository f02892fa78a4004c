"""Test linear models and decision trees against NumPy reference implementations."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from cohortflow import schemas
from cohortflow.functions.vectors import to_ml_vector
from cohortflow.jobs import classifiers as classifier_jobs
from cohortflow.jobs import risk
from cohortflow.jobs import sgd as sgd_jobs
from cohortflow.learning import gradient, linear, ordered_sgd, sgd, shards
from cohortflow.learning.classifiers import LinearClassifier, fit_classifier
from cohortflow.operators import sampling
from cohortflow.plans import features_sql, training
from cohortflow.sources.models import load_models
from cohortflow.sources.svmlight import read_svmlight
from tests import brute_force
from tests.brute_force import (
    SAMPLE_SCHEMA,
    to_svmlight_lines,
    dense,
    fit_logistic_newton,
    pairwise_auc,
    run_sequential_sgd,
    sigmoid,
)
from tests.support import (
    SimulatedCrash,
    read_folder_lines,
    collect_sorted_rows,
    run_sql,
    crash_before_publish,
    write_lines,
)

WIDTH = 12
SAMPLES = brute_force.generate_samples(603, WIDTH)
MATRIX, LABELS = dense(SAMPLES, WIDTH)
SEEN, UNSEEN = SAMPLES[:400], SAMPLES[400:]


@pytest.fixture
def samples(spark):
    return spark.createDataFrame(SAMPLES, SAMPLE_SCHEMA)


@pytest.fixture
def sample_file(tmp_path):
    # The samples are synthetic, and the last line is intentionally malformed.
    return write_lines(
        tmp_path / "samples.txt", [*to_svmlight_lines(SAMPLES[::-1]), "99999 1 oops"]
    )


def collect_weights(models):
    return np.array([row[-1] for row in collect_sorted_rows(models.dense())]).reshape(
        -1, models.width
    )


def compute_holdout_metrics(test_mask):
    weights, intercept = fit_logistic_newton(MATRIX[~test_mask], LABELS[~test_mask])
    predictions = (MATRIX[test_mask] @ weights + intercept > 0).astype(int)
    return (predictions == LABELS[test_mask]).mean(), pairwise_auc(
        LABELS[test_mask], predictions
    )


def test_shard_totals_are_summed_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 3)
    monkeypatch.setattr(shards, "SHARD_VALUES", 1000)
    with shards.Shards(spark.range(1000), ["id"], size_sql="11") as sharded:
        total = sharded.total(
            lambda shard_id, rows: [1, shard_id, rows["id"].to_numpy().sum()], [3]
        )
    assert total.tolist() == [11, sum(range(11)), sum(range(1000))]


def test_logistic_regression_matches_newton_solver(spark, data_dir):
    train_samples = brute_force.load_table_samples(data_dir, "data_split = 'train'")
    holdout_samples = brute_force.load_table_samples(data_dir, "data_split <> 'train'")
    weights, intercept = fit_logistic_newton(
        *dense(train_samples, schemas.FEATURE_WIDTH)
    )
    expected = sigmoid(
        dense(holdout_samples, schemas.FEATURE_WIDTH)[0] @ weights + intercept
    )
    result_pdf = (
        training.logistic_regression(spark, data_dir)
        .toPandas()
        .sort_values("patient_id")
    )
    np.testing.assert_allclose(result_pdf.probability, expected, atol=1e-6)
    assert (result_pdf.prediction == (result_pdf.probability > 0.5)).all()


def test_logistic_regression_handles_widely_varying_feature_scales(spark):
    scales = 10.0 ** (np.arange(WIDTH) % 7 - 2)
    scaled_samples = [
        (*rest, idxs, (scales[idxs] * vals).tolist()) for *rest, idxs, vals in SAMPLES
    ]
    samples_df = spark.createDataFrame(scaled_samples, SAMPLE_SCHEMA)
    classifier = fit_classifier("logistic_regression", samples_df, WIDTH)
    weights, intercept = fit_logistic_newton(MATRIX * scales, LABELS)
    np.testing.assert_allclose(
        collect_weights(classifier.model)[0] * scales, weights * scales, atol=1e-5
    )
    assert classifier.model.intercepts == pytest.approx([intercept], abs=1e-5)


def test_logistic_regression_matches_mllib(samples):
    vectors_df = samples.withColumn(
        "features", to_ml_vector(samples.idxs, samples.vals, WIDTH)
    )
    mllib_model = LogisticRegression(
        regParam=1 / 603, standardization=False, tol=1e-12
    ).fit(vectors_df)
    model = fit_classifier("logistic_regression", samples, WIDTH).model
    np.testing.assert_allclose(
        collect_weights(model)[0], mllib_model.coefficients.toArray(), atol=1e-5
    )


def test_svm_converges_to_stationary_point(spark, samples, tmp_path):
    fit_classifier("linear_svm", samples, WIDTH).save(spark, str(tmp_path))
    svm = LinearClassifier.load(spark, str(tmp_path))
    margins = (
        svm.predict(samples).toPandas().sort_values("patient_id").margin.to_numpy()
    )
    signs = 2 * LABELS - 1
    loss_gradients = -2 * signs * np.maximum(1 - signs * margins, 0)
    assert abs(loss_gradients @ MATRIX + collect_weights(svm.model)[0]).max() < 0.01
    assert abs(loss_gradients.sum()) < 0.01


def test_training_requires_both_labels_and_known_classifier(samples):
    with pytest.raises(ValueError, match="both labels"):
        fit_classifier("linear_svm", samples.where("label = 1"), WIDTH)
    with pytest.raises(ValueError, match="unknown classifier"):
        fit_classifier("forest", samples, WIDTH)


def test_each_leaf_predicts_majority_training_label(spark, data_dir):
    result_pdf = training.decision_tree(spark, data_dir).toPandas()
    majority_labels = (
        result_pdf[result_pdf.data_split == "train"].groupby("leaf").label.mean() > 0.5
    )
    assert 2 <= result_pdf.leaf.nunique() <= 32
    assert (result_pdf.prediction == result_pdf.leaf.map(majority_labels)).all()


def impurity(labels, split_mask):
    return sum(
        len(side) * side.var()
        for side in (labels[split_mask], labels[~split_mask])
        if len(side)
    )


def test_every_tree_split_minimizes_impurity(spark):
    rounded_samples = [(*rest, np.round(vals, 1).tolist()) for *rest, vals in SAMPLES]
    matrix, _ = dense(rounded_samples, WIDTH)
    tree = fit_classifier(
        "decision_tree", spark.createDataFrame(rounded_samples, SAMPLE_SCHEMA)
    )
    assert 32 <= max(tree.nodes) < 64
    indices_by_node = {1: np.arange(len(matrix))}
    for node_id, node in sorted(tree.nodes.items()):
        rows, labels = (
            matrix[indices_by_node[node_id]],
            LABELS[indices_by_node[node_id]],
        )
        assert (node.samples, node.positives) == (len(labels), labels.sum())
        if node_id < 32:
            min_impurity = min(
                impurity(labels, column > threshold)
                for column in rows.T
                for threshold in set(column)
            )
            split_mask = (
                labels < 0
                if node.idx is None
                else rows[:, node.idx] / node.threshold >= 1
            )
            assert impurity(labels, split_mask) == pytest.approx(min_impurity)
            indices_by_node[2 * node_id] = indices_by_node[node_id][~split_mask]
            indices_by_node[2 * node_id + 1] = indices_by_node[node_id][split_mask]


def test_tree_supports_negative_thresholds_and_predicts_zero_on_tie(spark):
    rows = [(1, 1, [0], [-2.0]), (2, 1, [], []), (3, 0, [0], [0.0])]
    samples_df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    predictions_df = fit_classifier("decision_tree", samples_df).predict(samples_df)
    assert collect_sorted_rows(predictions_df) == [
        (1, 1, 3, 1),
        (2, 1, 2, 0),
        (3, 0, 2, 0),
    ]


def test_classifiers_beat_chance_on_held_out_patients(
    spark, data_root, tmp_path, caplog
):
    paths = []
    for split in ("train", "validation"):
        sql = f"SELECT line_text FROM svmlight_lines WHERE data_split = '{split}'"
        lines = run_sql(data_root / "sf0.1", sql)["line_text"].to_pylist()
        paths.append(write_lines(tmp_path / split, lines))
    report_pdf = (
        classifier_jobs.compare_classifiers(spark, *paths).toPandas().set_index("model")
    )
    assert report_pdf.auc_hard[["logistic_regression", "linear_svm"]].min() > 0.7
    assert report_pdf.auc_hard["decision_tree"] > 0.6
    skipped_count = (
        len((tmp_path / "train").read_text().splitlines()) - report_pdf.n_train.iloc[0]
    )
    assert f"skipped {skipped_count} lines" in caplog.text


def test_shuffle_cv_meets_auc_threshold_on_largest_dataset(spark, data_root, tmp_path):
    sql = "SELECT line_text FROM svmlight_lines WHERE data_split = 'train'"
    lines = run_sql(data_root / "sf0.1", sql)["line_text"].to_pylist()
    report_pdf = classifier_jobs.shuffle_cv(
        spark, write_lines(tmp_path / "train", lines)
    ).toPandas()
    assert sorted(report_pdf.iteration) == list(range(5))
    assert (
        report_pdf.n_test == np.ceil((report_pdf.n_train + report_pdf.n_test) / 5)
    ).all()
    assert report_pdf.mean_auc_hard.min() >= 0.7


def test_samples_are_scored_only_by_requested_models(spark):
    models = linear.models_from_matrix(
        spark, np.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    )
    samples_df = spark.createDataFrame(
        [(1, [0], [1.0], [1]), (2, [1], [2.0], [0, 2]), (3, [0], [1.0], [])],
        "patient_id bigint, idxs array<bigint>, vals array<double>, wanted array<int>",
    )
    margins_df = linear.with_margins(samples_df, models, "wanted").select(
        "patient_id", "margins"
    )
    assert collect_sorted_rows(margins_df) == [
        (1, [None, 3.0, None]),
        (2, [4.0, None, 12.0]),
        (3, [None] * 3),
    ]
    scored_df = linear.score_models(samples_df, models, only="wanted")
    model_margins_df = scored_df.select("patient_id", "model_id", "margin")
    assert collect_sorted_rows(model_margins_df) == [
        (1, 1, 3.0),
        (2, 0, 4.0),
        (2, 2, 12.0),
    ]


def test_predictions_are_written_with_patient_ids(spark, sample_file, tmp_path):
    classifier_jobs.predict_mortality(
        spark, sample_file, sample_file, str(tmp_path), with_ids=True
    )
    weights, intercept = fit_logistic_newton(MATRIX, LABELS)
    predictions = (MATRIX @ weights + intercept > 0).astype(int)
    expected = [f"{sample[0]},{label}" for sample, label in zip(SAMPLES, predictions)]
    assert read_folder_lines(tmp_path / "predictions", "patient_id,label") == expected


@pytest.mark.parametrize("name", ["linear_svm", "decision_tree"])
def test_svm_and_tree_predict_for_unseen_patients(spark, tmp_path, name):
    train_df, test_df = (
        spark.createDataFrame(split, SAMPLE_SCHEMA) for split in (SEEN, UNSEEN)
    )
    paths = [
        write_lines(tmp_path / f"{n}.txt", to_svmlight_lines(split))
        for n, split in enumerate((SEEN, UNSEEN))
    ]
    options = {"classifier": name, "with_ids": True}
    classifier_jobs.predict_mortality(spark, *paths, f"{tmp_path}/out", **options)
    predictions_df = fit_classifier(name, train_df).predict(test_df)
    expected = collect_sorted_rows(predictions_df.select("patient_id", "prediction"))
    output_lines = read_folder_lines(tmp_path / "out/predictions", "patient_id,label")
    assert output_lines == [f"{patient_id},{label}" for patient_id, label in expected]
    assert pairwise_auc(LABELS[len(SEEN) :], [label for _, label in expected]) > 0.5


def test_averaged_ensemble_is_evaluated_on_unseen_patients(spark, tmp_path):
    paths = [
        write_lines(tmp_path / f"{n}.txt", to_svmlight_lines(split))
        for n, split in enumerate((SEEN, UNSEEN))
    ]
    options = {"members": 2, "with_ids": True, "num_features": WIDTH}
    result = collect_sorted_rows(
        sgd_jobs.averaged_sgd_ensemble(spark, *paths, f"{tmp_path}/out", **options)
    )
    matrix, labels = dense(UNSEEN, WIDTH)
    member_probs = sigmoid(
        matrix @ np.reshape([row[2] for row in result], (2, WIDTH)).T
    )
    assert (
        0.7
        < result[0][-1]
        == pytest.approx(pairwise_auc(labels, member_probs.mean(axis=1).round(9)))
    )


def test_kfold_cv_matches_five_separate_fits(spark, sample_file):
    result = collect_sorted_rows(
        classifier_jobs.kfold_cv(spark, sample_file, with_ids=True)
    )
    fold_masks = [
        np.isin(np.arange(603), indices)
        for indices in np.array_split(np.arange(603), 5)
    ]
    fold_metrics = [compute_holdout_metrics(mask) for mask in fold_masks]
    expected = [
        (
            n,
            mask.sum(),
            LABELS[mask].sum(),
            *fold_metrics[n],
            *np.mean(fold_metrics, axis=0),
        )
        for n, mask in enumerate(fold_masks)
    ]
    np.testing.assert_allclose(result, expected)


def test_shuffle_cv_matches_separate_fits(spark, samples, sample_file):
    result_df = classifier_jobs.shuffle_cv(
        spark, sample_file, iterations=3, seed=4, with_ids=True
    )
    splits_df = sampling.shuffle_split_assign(
        samples.select("patient_id"), iterations=3, seed=4
    )
    split_metrics = [
        compute_holdout_metrics(mask)
        for mask in np.reshape([r[-1] for r in collect_sorted_rows(splits_df)], (3, -1))
    ]
    expected = [
        (n, 482, 121, *metrics, *np.mean(split_metrics, axis=0))
        for n, metrics in enumerate(split_metrics)
    ]
    np.testing.assert_allclose(collect_sorted_rows(result_df), expected)


def test_gradient_descent_resumes_exactly_and_is_partition_invariant(
    spark, samples, tmp_path
):
    def fit(df, folder, **options):
        checkpoint_dir = f"{tmp_path}/{folder}"
        return gradient.gradient_descent(
            df, checkpoint_dir, steps=6, width=WIDTH, **options
        )

    with crash_before_publish("step-000003.npz"), pytest.raises(SimulatedCrash):
        fit(samples, "stopped")
    resumed_weights = collect_weights(fit(samples, "stopped"))
    assert (
        resumed_weights == collect_weights(fit(samples.repartition(3), "clean"))
    ).all()
    np.testing.assert_allclose(
        resumed_weights[0],
        brute_force.run_gradient_descent(MATRIX, LABELS, 0.1, 0.01, 6),
    )
    assert not collect_weights(fit(samples.limit(0), "empty")).any()
    with pytest.raises(ValueError, match="other settings"):
        fit(samples, "stopped", settings=[(0.5, 0.0)])
    with pytest.raises(ValueError, match="other settings"):
        fit(samples.withColumn("label", 1 - samples.label), "stopped")


def test_gradient_model_and_parameter_sweep_match_reference(spark, data_dir):
    splits = [
        dense(
            brute_force.load_table_samples(data_dir, f"data_split = '{split}'"),
            schemas.FEATURE_WIDTH,
        )
        for split in ("train", "validation")
    ]
    fitted_weights = [
        weight
        for _, weight in collect_sorted_rows(
            training.gradient_logistic(spark, data_dir)
        )
    ]
    expected = brute_force.run_gradient_descent(*splits[0], 0.1, 0.01)
    np.testing.assert_allclose(fitted_weights, expected, atol=1e-14)
    sweep = collect_sorted_rows(training.gradient_parameter_sweep(spark, data_dir))
    assert [row[1:3] for row in sweep] == [
        (eta, mu) for eta in (0.01, 0.1, 1) for mu in (0, 0.01)
    ]
    for _, eta, mu, *losses, is_best in sweep:
        weights = brute_force.run_gradient_descent(*splits[0], eta, mu)
        expected = [
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean() for x, y in splits
        ]
        assert losses == pytest.approx(expected)
        assert is_best == (losses[1] == min(row[4] for row in sweep))


@pytest.mark.parametrize(("form", "weight"), [("l2", 0.00174974), ("abs", 0.00074974)])
def test_regularization_penalty_is_divided_among_sample_features(spark, form, weight):
    rows = [(1, 0, [0, 1], [1.0, 0.5]), (2, 1, [], []), (3, 1, [0], [1.0])]
    bagged_df = sampling.bag_samples(
        spark.createDataFrame(rows, SAMPLE_SCHEMA), members=1, ratio=1
    )
    ensemble = ordered_sgd.ordered_ensemble(
        bagged_df, 1, sgd.UpdateRule(0.1, 0.01, form), width=2
    )
    np.testing.assert_allclose(collect_weights(ensemble), [[weight, -0.025]], atol=1e-8)


def test_chunked_ensemble_training_matches_sequential_sgd(samples):
    bagged_df = sampling.bag_samples(samples.repartition(5), members=3)
    ensemble = ordered_sgd.ordered_ensemble(
        bagged_df, 3, sgd.UpdateRule(0.01), WIDTH, leg_values=500
    )
    bags = [
        [row[:-1] for row in collect_sorted_rows(bagged_df) if member in row[-1]]
        for member in range(3)
    ]
    np.testing.assert_allclose(
        collect_weights(ensemble), [run_sequential_sgd(bag, WIDTH) for bag in bags]
    )


def test_speculative_chunks_match_sequential_sgd_in_fewer_sweeps(spark):
    # The chunks are small enough that some contain no samples for a given ensemble member.
    bagged_df = sampling.bag_samples(
        spark.createDataFrame(SAMPLES[:150], SAMPLE_SCHEMA), members=2
    )
    with patch.object(ordered_sgd, "_sweep", wraps=ordered_sgd._sweep) as sweep_spy:
        ensemble = ordered_sgd.ordered_ensemble(
            bagged_df, 2, sgd.UpdateRule(0.01), WIDTH, leg_values=20, legs_in_flight=20
        )
    bags = [
        [row[:-1] for row in collect_sorted_rows(bagged_df) if member in row[-1]]
        for member in range(2)
    ]
    expected = [run_sequential_sgd(bag, WIDTH) for bag in bags]
    np.testing.assert_allclose(collect_weights(ensemble), expected, rtol=0, atol=1e-11)
    assert sweep_spy.call_count < 20


def test_saved_ensemble_matches_sequential_sgd_on_saved_bags(
    spark, sample_file, tmp_path
):
    options = {"with_ids": True, "num_features": WIDTH}
    output_dir = tmp_path / "out"
    train = partial(
        sgd_jobs.sgd_ensemble, spark, sample_file, str(output_dir), **options
    )
    averaged_df = sgd_jobs.averaged_sgd_ensemble(
        spark, sample_file, sample_file, str(output_dir), members=7, **options
    )
    assert (
        averaged_df.first().n_train == len(SAMPLES)
        and averaged_df.first().test_auc > 0.7
    )
    for weights in np.reshape(
        [row[2] for row in collect_sorted_rows(averaged_df)], (7, WIDTH)
    ):
        assert pairwise_auc(LABELS, MATRIX @ weights) > 0.7

    result = np.reshape(collect_sorted_rows(train()), (5, WIDTH, 4))
    assert len(list(output_dir.glob("bags/model_id=*"))) == 5
    for member, rows in enumerate(result):
        bag = set(map(int, read_folder_lines(output_dir / f"bags/model_id={member}")))
        assert (rows[:, 3] == len(bag)).all()
        np.testing.assert_allclose(
            rows[:, 2], run_sequential_sgd([s for s in SAMPLES if s[0] in bag], WIDTH)
        )

    roc_df = sgd_jobs.ensemble_roc(
        spark, f"{output_dir}/model", sample_file, str(output_dir), with_ids=True
    )
    expected_auc = pairwise_auc(
        LABELS, sigmoid(MATRIX @ result[:, :, 2].T).mean(axis=1).round(9)
    )
    assert [
        float(line) for line in read_folder_lines(output_dir / "roc_auc", "auc")
    ] == [pytest.approx(expected_auc)]
    assert (
        len(
            read_folder_lines(
                output_dir / "roc_curve", "point_no,threshold,tp,fp,tpr,fpr"
            )
        )
        == roc_df.count()
    )
    with pytest.raises(ValueError, match="exactly one"):
        sgd_jobs.model_roc(spark, f"{output_dir}/model", sample_file, str(output_dir))


def test_wide_ensemble_with_concurrent_chunks_matches_sequential_sgd(spark, tmp_path):
    wide_samples = [
        (*rest, [idx * 450 for idx in idxs], vals) for *rest, idxs, vals in SAMPLES
    ]
    options = {
        "with_ids": True,
        "num_features": 5000,
        "leg_values": 600,
        "legs_in_flight": 4,
    }
    path = write_lines(tmp_path / "samples", to_svmlight_lines(wide_samples[::-1]))
    result_df = sgd_jobs.sgd_ensemble(spark, path, str(tmp_path), members=2, **options)
    for member, rows in enumerate(
        np.reshape(collect_sorted_rows(result_df), (2, 5000, 4))
    ):
        bag = set(map(int, read_folder_lines(tmp_path / f"bags/model_id={member}")))
        expected = run_sequential_sgd(
            [sample for sample in wide_samples if sample[0] in bag], 5000
        )
        np.testing.assert_allclose(rows[:, 2], expected, rtol=0, atol=1e-10)


def test_holdout_auc_meets_thresholds_on_largest_dataset(spark, data_root):
    svm_pdf = training.linear_svm(spark, str(data_root / "sf0.1")).toPandas()
    assert pairwise_auc(svm_pdf.label, svm_pdf.margin) >= 0.78
    scored_df = training.events_to_risk_model(spark, str(data_root / "sf0.1"))
    test_pdf = scored_df.where("data_split = 'test'").toPandas()
    assert pairwise_auc(test_pdf.label, test_pdf.probability) >= 0.7


@pytest.mark.parametrize("shard_values", [30_000, 3_000_000])
def test_single_pass_averaged_sgd_learns_and_uses_each_sample_once(
    spark, data_root, tmp_path, monkeypatch, shard_values
):
    monkeypatch.setattr(shards, "SHARD_VALUES", shard_values)
    train_samples, test_samples = (
        brute_force.load_table_samples(data_root / "sf0.1", f"data_split = '{split}'")
        for split in ("train", "test")
    )
    path = write_lines(
        tmp_path / "train", to_svmlight_lines(train_samples, with_ids=False)
    )
    _, feature_counts, weights = np.transpose(
        collect_sorted_rows(sgd_jobs.sgd_train(spark, path, f"{tmp_path}/model"))
    )
    feature_idxs = [idx for _, _, idxs, _ in train_samples for idx in idxs]
    assert (
        feature_counts == np.bincount(feature_idxs, minlength=len(feature_counts))
    ).all()
    assert not weights[feature_counts == 0].any()
    losses = [
        np.logaddexp(0, (1 - 2 * y) * (weights[i] @ v)) for _, y, i, v in train_samples
    ]
    assert np.mean(losses) < 0.62
    path = write_lines(
        tmp_path / "test", to_svmlight_lines(test_samples, with_ids=False)
    )
    assert (
        sgd_jobs.model_roc(spark, f"{tmp_path}/model", path, str(tmp_path)).first().auc
        > 0.7
    )


def test_duplicate_patient_rows_are_scored_separately(spark):
    model = linear.single_model(
        spark.createDataFrame([(0, 0, 2.0)], schemas.LINEAR_WEIGHTS)
    )
    rows = (
        [(1, 1, [0, 1], [1.0, 1.0])] * 2 + [(1, 1, [0], [3.0])] + [(1, 1, [], [])] * 2
    )
    scored_df = linear.score_models(spark.createDataFrame(rows, SAMPLE_SCHEMA), model)
    assert [
        margin for (margin,) in collect_sorted_rows(scored_df.select("margin"))
    ] == [0, 0, 2, 2, 6]


def test_scoring_handles_overflow_and_rejects_empty_ensemble(spark):
    weights_df = spark.createDataFrame(
        [(0, 0, 4.0), (0, 1, -8.0)], schemas.LINEAR_WEIGHTS
    )
    extreme_df = spark.createDataFrame([(1, 1, [0, 1], [1e308, 1e308])], SAMPLE_SCHEMA)
    assert (
        linear.score_models(extreme_df, linear.single_model(weights_df))
        .first()
        .probability
        == 0
    )
    with pytest.raises(ValueError, match="no members"):
        linear.score_ensemble(extreme_df, linear.ensemble_members(weights_df))


def test_risk_model_matches_direct_fit_on_typed_features(spark, data_dir, tmp_path):
    scored_df = risk.events_to_risk_model(spark, data_dir, str(tmp_path))
    result_pdf = scored_df.toPandas().sort_values("patient_id")
    vectors = collect_sorted_rows(run_sql(data_dir, features_sql.SPARSE_VECTORS))
    matrix, labels = dense(vectors, schemas.FEATURE_WIDTH)
    train_mask = (result_pdf.data_split == "train").to_numpy()
    weights, intercept = fit_logistic_newton(matrix[train_mask], labels[train_mask])
    np.testing.assert_allclose(
        result_pdf.probability, sigmoid(matrix @ weights + intercept), atol=1e-6
    )
    assert result_pdf.features.tolist() == [len(idxs) for _, _, idxs, _ in vectors]
    test_rows = result_pdf[~train_mask].itertuples()
    expected_lines = [
        f"{row.patient_id},{int(row.probability > 0.5)}" for row in test_rows
    ]
    assert (
        read_folder_lines(tmp_path / "predictions", "patient_id,label")
        == expected_lines
    )
    header = "tp,fp,fn,tn,accuracy,auc_hard,precision,recall,f1"
    assert len(read_folder_lines(tmp_path / "metrics", header)) == 1
    saved_models = load_models(spark, f"{tmp_path}/model")
    assert saved_models.intercepts == pytest.approx([intercept], abs=1e-5)


def test_ensemble_job_resumes_after_crash_and_matches_sequential_sgd(
    spark, data_dir, tmp_path
):
    with crash_before_publish("_stages/training"), pytest.raises(SimulatedCrash):
        risk.events_to_ensemble(spark, data_dir, str(tmp_path))
    first_stage_files = sorted(tmp_path.glob("training/part-*"))
    result = collect_sorted_rows(
        risk.events_to_ensemble(spark, data_dir, str(tmp_path))
    )
    assert sorted(tmp_path.glob("training/part-*")) == first_stage_files

    num_features = len(read_folder_lines(tmp_path / "vocabulary"))
    train_and_test = read_svmlight(
        spark, f"{tmp_path}/t*ing", with_ids=True, num_features=num_features
    )
    saved_samples = collect_sorted_rows(train_and_test.strict())
    bags = [
        set(map(int, read_folder_lines(tmp_path / f"bags/model_id={member}")))
        for member in range(5)
    ]
    assert set.union(*bags) <= {row[0] for row in result if row[3] == "train"}
    member_weights = np.array(
        [
            run_sequential_sgd([s for s in saved_samples if s[0] in bag], num_features)
            for bag in bags
        ]
    )
    expected = sigmoid(dense(saved_samples, num_features)[0] @ member_weights.T).mean(
        axis=1
    )
    np.testing.assert_allclose([row[-1] for row in result], expected)
