"""Tests for per-worker model caching, SQL scoring by model name, and pipelines saved with their preprocessing."""

import os
import uuid
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from lakewright.operators import model_cache, naive_bayes
from lakewright.operators.generation import generate
from lakewright.operators.python_stages import make_model_udf
from lakewright.operators.table_functions import partition_table_arg, make_udtf
from lakewright.plans.models import model_table, pipelines, returns
from lakewright.plans.models.model_table import ModelTable
from lakewright.plans.models.pipelines import Recipe
from lakewright.plans.models.registry import RegisteredModel
from lakewright.session import create_small_df
from tests.support import assert_rows, physical_plan, run_sql


def test_model_cache_evicts_lru_and_keeps_one_revision_per_model():
    loads, prefix = [], uuid.uuid4().hex

    def get_model(name, revision=1):
        def load():
            loads.append(f"{name}{revision}")
            return len(loads)

        return model_cache.get_or_load_model(prefix + name, revision, load)

    assert [get_model("a"), get_model("a"), get_model("a", 2), get_model("a")] == [
        1,
        1,
        2,
        3,
    ]
    for name in "bcdaeab":
        get_model(name)
    assert loads[3:] == ["b1", "c1", "d1", "e1", "b1"]


def _count_loads_per_worker(spark, *marker_cols):
    """Return the distinct per-worker load counts and the markers seen. Each column yields "<worker pid> <load id>"."""
    markers = {
        row[0]
        for col in marker_cols
        for row in spark.range(80, numPartitions=40).select(col).collect()
    }
    return set(Counter(marker.split()[0] for marker in markers).values()), markers


def test_model_loads_once_per_worker_not_per_task(spark):
    def load():
        marker = f"{os.getpid()} {uuid.uuid4()}"
        return lambda values: [marker] * len(values)

    def make_marker_col(revision):
        return make_model_udf(load, "string", name="marks", revision=revision)(
            F.col("id")
        )

    load_counts, first_markers = _count_loads_per_worker(
        spark, make_marker_col("1"), make_marker_col("1")
    )
    assert load_counts == {1} and len(first_markers) < 80
    assert first_markers.isdisjoint(
        _count_loads_per_worker(spark, make_marker_col("2"))[1]
    )
    assert _count_loads_per_worker(
        spark, generate(F.col("id").cast("string"), load)["reply"]
    )[0] == {1}


def test_sql_scoring_uses_latest_or_pinned_revision_and_loads_once_per_worker(
    spark, namespace, monkeypatch
):
    class Scaler:
        def __init__(self, factor):
            self.factor = factor

        def __setstate__(self, state):
            vars(self).update(state, mark=f"{os.getpid()} {uuid.uuid4()}")

        def __call__(self, batch):
            return batch.to_pandas().assign(
                scaled=lambda pdf: pdf.id * self.factor, mark=self.mark
            )

    def score(sql_args):
        return spark.sql(
            f"SELECT * FROM scale(TABLE(SELECT id FROM range(0, 80, 1, 40)), {sql_args})"
        )

    monkeypatch.setattr(model_table, "PART_BYTES", 100)
    models = ModelTable(namespace)
    assert (models.store("scaler", Scaler(2)), models.store("other", Scaler(0.5))) == (
        1,
        1,
    )
    models.register_function(
        "scale", "id int, scaled int, model_revision int, mark string"
    )
    first_rows = score("'scaler'").collect()
    assert_rows(
        [row[:3] for row in first_rows],
        [(row_id, 2 * row_id, 1) for row_id in range(80)],
    )
    assert models.store("scaler", Scaler(3)) == 2
    pinned_rows = score("'scaler', 1").collect()
    assert set(
        Counter(
            marker.split()[0]
            for marker in {row.mark for row in first_rows + pinned_rows}
        ).values()
    ) == {1}
    assert_rows(
        score("'scaler'").drop("mark"),
        [(row_id, 3 * row_id, 2) for row_id in range(80)],
    )
    assert "Exchange" not in physical_plan(score("'scaler'"))
    assert_rows(
        models.revisions().drop("sha256"), [("scaler", 1), ("scaler", 2), ("other", 1)]
    )
    assert models.load("scaler", 1).factor == 2
    expected_errors = {
        "'absent'": "no model absent",
        "'scaler', 3": "revision 3",
        "'other'": "truncated",
    }
    for sql_args, message in expected_errors.items():
        with pytest.raises(Exception, match=message):
            score(sql_args).collect()


@pytest.mark.usefixtures("as_if_large")
def test_udtf_splits_skewed_group_and_streams_batches(spark):
    def make_batch_handler(label):
        handler_id = uuid.uuid4().hex
        metadata = {"label": [label], "step": [handler_id]}
        return lambda batch: metadata | {
            "keys": [batch["key"].unique().to_pylist()],
            "rows": [len(batch)],
        }

    describe_batches = make_udtf(
        make_batch_handler,
        "label string, step string, keys array<bigint>, rows int",
        batch_rows=50,
    )
    skewed_df = spark.range(6000, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 300) AS key"
    )
    batches = describe_batches(
        partition_table_arg(skewed_df, ["key"], 500), F.lit("x")
    ).collect()
    assert {(batch.label, len(batch["keys"])) for batch in batches} == {("x", 1)}
    assert (
        sum(batch.rows for batch in batches),
        max(batch.rows for batch in batches),
    ) == (6000, 50)
    handlers_per_key = Counter(
        key for key, _ in {(batch["keys"][0], batch.step) for batch in batches}
    )
    assert handlers_per_key.pop(None) > 4 and set(handlers_per_key.values()) == {1}


def test_naive_bayes_counts_nulls_and_smooths_unseen_values(spark, monkeypatch):
    rows = [
        ("a", 1, True),
        ("a", None, True),
        ("A", None, False),
        (None, 1, False),
        (None, 2, False),
        ("z", 9, None),
    ]
    train_df = create_small_df(spark, rows, "word string, size int, label boolean")
    model = naive_bayes.fit_naive_bayes(train_df, ["word", "size"], "label", "chance")

    def compute_posterior(true_counts, false_counts):
        true_score = 3 * np.prod(np.add(true_counts, 1) / 6)
        false_score = 4 * np.prod(np.add(false_counts, 1) / 7)
        return true_score / (true_score + false_score)

    test_batch = (
        create_small_df(
            spark, [("a", None), (None, 2), ("z", 9)], "word string, size bigint"
        )
        .toArrow()
        .to_batches()[0]
    )
    expected = [
        compute_posterior([2, 1], [0, 1]),
        compute_posterior([0, 0], [2, 1]),
        compute_posterior([0, 0], [0, 0]),
    ]
    assert model(test_batch)["chance"] == pytest.approx(expected)
    monkeypatch.setattr(naive_bayes, "MOST_VALUES", 5)
    with pytest.raises(ValueError, match="more than 5 values"):
        naive_bayes.fit_naive_bayes(train_df, ["word", "size"], "label", "chance")


def test_custom_model_is_stored_as_next_revision(spark, tiny, namespace):
    def fit_promotion_model(_):
        return lambda batch: {
            "return_probability": pc.if_else(batch["promoted"], 1.0, 0.0)
        }

    default_rows = returns.sql_model_scoring(spark, tiny, namespace=namespace).collect()
    custom_df = returns.sql_model_scoring(
        spark, tiny, namespace=namespace, fit=fit_promotion_model
    )
    assert {row.return_probability for row in custom_df.collect()} == {0, 1}
    assert_rows(
        namespace.read("return_predictions")
        .where("model_revision = 1")
        .drop("model_revision"),
        default_rows,
    )


def _least_squares_predictions(train_rows, test_rows, spec):
    """Compute reference least-squares predictions for a feature spec without Spark."""
    global_mean = fmean(row[spec.target] for row in train_rows)
    targets_by_category = defaultdict(list)
    fill_values = {
        name: fmean([row[name] for row in train_rows if row[name] is not None] or [0])
        for name in spec.numbers
    }
    for row, name in (
        (row, name)
        for row in train_rows
        for name in spec.categories
        if row[name] is not None
    ):
        targets_by_category[name, row[name]].append(row[spec.target])
    target_means = {key: fmean(values) for key, values in targets_by_category.items()}

    def build_features(row):
        numeric_features = (
            fill_values[name] if row[name] is None else float(row[name])
            for name in spec.numbers
        )
        return [
            1,
            *numeric_features,
            *(
                target_means.get((name, row[name]), global_mean)
                for name in spec.categories
            ),
        ]

    weights = np.linalg.lstsq(
        list(map(build_features, train_rows)),
        [float(row[spec.target]) for row in train_rows],
    )[0]
    return (np.array(list(map(build_features, test_rows))) @ weights).tolist()


def test_both_profit_model_versions_match_least_squares_reference(
    spark, tables, tmp_path
):
    query = "SELECT DISTINCT channel_sales.*, d_year FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk"
    columns, rows = run_sql(query, tables)
    sales = [dict(zip(columns, row)) for row in rows]
    train_rows = [
        sale
        for sale in sales
        if sale["d_year"] < 2002 and sale["net_profit"] is not None
    ]
    test_rows = [sale for sale in sales if sale["d_year"] == 2002]
    expected = {}
    for version, spec in enumerate(pipelines.PROFIT_FEATURE_SPECS, 1):
        for sale, predicted in zip(
            test_rows, _least_squares_predictions(train_rows, test_rows, spec)
        ):
            actual = None if sale["net_profit"] is None else float(sale["net_profit"])
            expected[
                version, sale["channel"], sale["order_number"], sale["item_sk"], actual
            ] = predicted
    scored_df = pipelines.versioned_model_scoring(spark, tables, registry=str(tmp_path))
    assert_rows(
        scored_df, [(*key, predicted) for key, predicted in expected.items()], 1e-7
    )
    versions_df = pipelines.list_versions(
        RegisteredModel(spark, str(tmp_path), pipelines.MODEL_NAME)
    )
    assert_rows(
        versions_df,
        [
            (version, "net_profit", spec.inputs)
            for version, spec in enumerate(pipelines.PROFIT_FEATURE_SPECS, 1)
        ],
    )


def test_scores_raw_rows_given_only_model_name_and_version(spark, tmp_path):
    schema = (
        "id int, x double, twice double, same int, empty double, kind string, y double"
    )
    rows = [
        (n, n % 7, n % 7 * 2, 1, None, "abc"[n % 3], n % 7 * 3 + n % 3 + n % 2)
        for n in range(60)
    ]
    train_df = create_small_df(spark, rows, schema)
    collinear_spec = Recipe("y", ["x", "twice", "same", "empty"], ["kind"])
    categorical_spec = Recipe("y", categories=["kind"])
    for spec, regressor in [
        (collinear_spec, None),
        (categorical_spec, DecisionTreeRegressor()),
    ]:
        pipeline_model = pipelines.fit_pipeline(train_df, spec, regressor)
        pipelines.register_pipeline(
            RegisteredModel(spark, str(tmp_path), "model"), pipeline_model, spec
        )

    registered = RegisteredModel(spark, str(tmp_path), "model")
    test_df = create_small_df(
        spark, [(1, 9, 18, 1, None, "new", None), (2, *[None] * 6), rows[4]], schema
    )
    records = [[row.asDict() for row in df.collect()] for df in (train_df, test_df)]
    scored_df = pipelines.score_rows(test_df.drop("y"), registered, 1).select(
        "id", "actual", "predicted"
    )
    assert_rows(
        scored_df,
        zip(
            [1, 2, 4], [None] * 3, _least_squares_predictions(*records, collinear_spec)
        ),
        1e-6,
    )
    scored_df = pipelines.score_rows(test_df.where("id = 4").select("kind"), registered)
    assert_rows(
        scored_df, [("b", 2, None, fmean(row[-1] for row in rows if row[5] == "b"))]
    )
    with pytest.raises(ValueError, match="needs the columns x"):
        pipelines.score_rows(test_df.drop("x"), registered, 1)
    for model, version in [
        (registered, 3),
        (registered, 0),
        (RegisteredModel(spark, str(tmp_path), "other"), None),
    ]:
        with pytest.raises(FileNotFoundError):
            pipelines.score_rows(test_df, model, version)
