"""Tests for model accuracy on held-out data, parity with NumPy references, and model registry metadata.

The reviews and corrupt objects created here are synthetic test data.
"""

import json
import re
from collections import Counter

import numpy as np
import pytest

from lakewright.operators.encoders import DEFAULT_ENCODER
from lakewright.plans.models import demand, density, digits, reviews
from lakewright.plans.models.registry import RegisteredModel
from lakewright.sources.commits import read_committed_table
from lakewright.sources.objects import bucket_objects
from tests import brute_force
from tests.support import (
    assert_rows,
    create_objects_df,
    physical_plan,
    read_records,
    make_object_records,
    write_tables,
)


def assert_probabilities(predictions, num_classes):
    for row in predictions:
        assert len(row.probabilities) == num_classes and sum(
            row.probabilities
        ) == pytest.approx(1)
        assert row.predicted == np.argmax(row.probabilities)


def accuracy(predictions):
    return np.mean(
        [row.predicted == row.label for row in predictions if row.label is not None]
    )


def test_digit_classifier_converges_and_records_metrics(spark, small, tmp_path):
    predictions = digits.digit_classifier_training(
        spark, small, registry=str(tmp_path)
    ).collect()
    assert_probabilities(predictions, 10)
    assert accuracy(predictions) >= 0.85
    model = RegisteredModel(spark, str(tmp_path), digits.MODEL_NAME)
    losses = model.versions.get(1).facts["losses"]
    assert losses[-1] < losses[0] / 2
    (metrics,) = model.evaluations()
    assert (metrics["total"], metrics["accuracy"]) == (
        len(predictions),
        pytest.approx(accuracy(predictions)),
    )


def test_training_resumes_from_checkpoint(spark, tiny, tmp_path, monkeypatch, caplog):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    images_df = bucket_objects(spark, tiny, "digits")
    parameters = digits.NetworkParameters([4], epochs=6, epochs_per_checkpoint=4)
    baseline, resumed = (
        RegisteredModel(spark, str(tmp_path), name) for name in ("straight", "resumed")
    )
    digits.train_network(images_df, baseline, parameters)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RegisteredModel, "register", raise_interrupt)
        digits.train_network(images_df, resumed, parameters)
    with caplog.at_level("INFO", "lakewright"):
        assert digits.train_network(images_df, resumed, parameters) == 1
    assert "from epoch 4" in caplog.text
    losses = resumed.versions.get().facts["losses"]
    assert len(losses) == 6 and losses == pytest.approx(
        baseline.versions.get().facts["losses"]
    )
    assert digits.train_network(images_df, resumed, parameters) == 2


def test_digit_jobs_return_no_rows_without_valid_training_images(spark, tmp_path):
    contents = {"test/1/a.png": brute_force.png([[0] * 28] * 28), "train/1/b.png": b""}
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("digits", contents)
    )
    assert digits.digit_classifier_training(spark, source).isEmpty()
    assert digits.classifier_evaluation(spark, source).isEmpty()


def test_classifier_evaluation_matches_nearest_centroid_reference(spark, tables):
    images = {"train": [], "test": []}
    for record in read_records(tables, "bucket_objects", bucket="digits"):
        name_match = re.fullmatch(
            r"(train|test)/([0-9])/[^/]+\.png", record["object_name"]
        )
        if name_match and (pixels := brute_force.decode_png_pixels(record["content"])):
            images[name_match[1]].append((int(name_match[2]), np.ravel(pixels)))
    by_digit = (
        [image for label, image in images["train"] if label == digit]
        for digit in range(10)
    )
    centroids = np.array([np.mean(examples, axis=0) for examples in by_digit])
    confusion = Counter(
        (label, int(((centroids - image) ** 2).sum(axis=1).argmin()))
        for label, image in images["test"]
    )
    expected = []
    for digit in {label for pair in confusion for label in pair}:
        support, predicted = (
            sum(count for pair, count in confusion.items() if pair[axis] == digit)
            for axis in (0, 1)
        )
        correct = confusion[digit, digit]
        expected.append(
            (
                digit,
                support,
                predicted,
                correct,
                correct / (support or 1),
                2 * correct / (support + predicted),
            )
        )
    total = confusion.total()
    correct = sum(row[3] for row in expected)
    overall = (
        None,
        total,
        total,
        correct,
        correct / total,
        sum(row[1] * row[5] for row in expected) / total,
    )
    assert_rows(digits.classifier_evaluation(spark, tables), [*expected, overall])


@pytest.mark.parametrize(
    ("featurize", "least"),
    [
        (reviews.word_presence, 0.8),
        (reviews.make_embedding_featurizer(DEFAULT_ENCODER), 0.6),
    ],
)
def test_review_confusion_matrix_meets_minimum_accuracy(
    spark, small, tmp_path, featurize, least
):
    cells = reviews.review_classifier_confusion(
        spark, small, registry=str(tmp_path), featurize=featurize
    ).collect()
    assert len(cells) == 36
    for cell in cells:
        assert cell.support == sum(
            other.records for other in cells if other.true_label == cell.true_label
        )
    correct = sum(
        cell.records for cell in cells if cell.true_label == cell.predicted_label
    )
    overall_accuracy = correct / sum(cell.records for cell in cells)
    assert overall_accuracy >= least
    model = RegisteredModel(spark, str(tmp_path), reviews.MODEL_NAME)
    assert model.evaluations()[0]["accuracy"] == pytest.approx(overall_accuracy)
    reject_reasons = {
        row.problem
        for row in read_committed_table(spark, f"{model.folder}/bad_lines").collect()
    }
    assert reject_reasons == {"invalid JSON", "no text", "no known label"}


def test_saved_review_model_scores_all_readable_objects(spark, small, tmp_path):
    predictions = reviews.review_batch_inference(
        spark, small, registry=str(tmp_path)
    ).collect()
    assert_probabilities(predictions, 6)
    assert accuracy(predictions) >= 0.8

    model = RegisteredModel(spark, str(tmp_path), reviews.MODEL_NAME)
    readable = {"a": '{"text": "", "label": 9}', "b": '{\n"text": ""\n}'}
    unreadable = {
        "cut": '{"text": "x',
        "list": '[{"text": "x"}]',
        "null": '{"text": null}',
        "absent": None,
    }
    scored_df = reviews.score_review_objects(
        create_objects_df(spark, readable | unreadable), model
    )
    first, second = sorted(scored_df.collect())
    assert (first.label, second.label, first.probabilities) == (
        9,
        None,
        second.probabilities,
    )
    assert_rows(
        read_committed_table(spark, f"{model.folder}/unreadable/1"),
        [(name,) for name in unreadable],
    )


def test_review_probabilities_include_classes_missing_from_training_data(
    spark, tmp_path
):
    contents = dict.fromkeys(
        ["train/a.jsonl", "test/b.json"], json.dumps({"text": "fine", "label": 1})
    )
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("reviews", contents)
    )
    predictions = reviews.review_batch_inference(spark, source).collect()
    assert_probabilities(predictions, 6)
    assert accuracy(predictions) == 1


def test_density_forecast_has_low_smape_on_held_out_months(spark, tables, tmp_path):
    forecast = density.county_density_forecast(
        spark, tables, registry=str(tmp_path)
    ).collect()
    test_rows = [row for row in forecast if row.split == "test"]
    smape = np.mean(
        [
            200
            * abs(row.actual - row.predicted)
            / (row.actual + abs(row.predicted) or 1)
            for row in test_rows
        ]
    )
    assert smape < 5
    metrics = {
        entry["split"]: entry
        for entry in RegisteredModel(
            spark, str(tmp_path), density.MODEL_NAME
        ).evaluations()
    }
    assert set(metrics) == {"train", "validation", "test"}
    assert metrics["test"]["smape"] == pytest.approx(smape)


def test_unseen_counties_fall_back_and_held_out_values_do_not_leak(spark, tmp_path):
    train_lines = [
        "1,AL,2022-01-01,1",
        "1,,2022-01-01,3",
        "1,AL,2022-02-01,2",
        "2,TX,2022-02-01,8",
    ]
    holdout_lines = [
        "1,AL,2022-03-01,900",
        "3,TX,2022-04-01,900",
        "4,,2022-04-01,900",
        "5,ZZ,2022-04-01,900",
    ]
    contents = {"a.csv": "\n".join(["header", *train_lines, *holdout_lines])}
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("panel", contents)
    )
    forecast_df = density.county_density_forecast(spark, source).select(
        "cfips", "split", "predicted"
    )
    assert_rows(
        forecast_df,
        [(1, "validation", 2.0), (3, "test", 8.0), (4, "test", 5.0), (5, "test", 5.0)],
    )


def test_demand_models_match_least_squares_and_score_from_sql(spark, tables):
    units_sold = Counter()
    for sale in read_records(tables, "channel_sales"):
        units_sold[sale["outlet_sk"], sale["sold_date_sk"]] += sale["quantity"] or 0
    days = [day for day in read_records(tables, "date_dim") if day["d_year"] <= 2002]
    design = np.array(
        [
            [1, day["d_moy"], day["d_dom"], day["d_dow"], day["d_holiday"] == "Y"]
            for day in days
        ],
        float,
    )
    is_test = np.array([day["d_year"] == 2002 for day in days])
    keys = np.array([day["date_sk"] for day in days])
    expected = []
    for outlet in {outlet for outlet, _ in units_sold} - {None}:
        actual = np.array([units_sold[outlet, key] for key in keys])
        coefficients = np.linalg.lstsq(design[~is_test], actual[~is_test])[0]
        predicted = design[is_test] @ coefficients
        mse = np.mean((predicted - actual[is_test]) ** 2)
        expected += [
            (outlet, *day, mse)
            for day in zip(keys[is_test].tolist(), actual[is_test].tolist(), predicted)
        ]
    assert_rows(demand.daily_demand_regression(spark, tables), expected)

    scored_df = spark.sql(
        f"SELECT predict_demand(id, 2, 3, 4, 'Y') FROM VALUES ({outlet}), (-1) AS outlets(id)"
    )
    assert_rows(scored_df, [(coefficients @ [1, 2, 3, 4, 1],), (None,)])
    assert not re.search("Python|NestedLoop|Cartesian", physical_plan(scored_df))
