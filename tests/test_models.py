"""Test the tree models on held-out days and against simple reference versions of their inputs."""

import random
import statistics
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pytest import approx

from shelfcast import schemas
from shelfcast.errors import MissingInputError
from shelfcast.functions.metrics import rmse
from shelfcast.models import boosting, growing, matrix, per_store
from shelfcast.models.boosting import DemandModel, build_estimator
from shelfcast.operators.calendar import calendar_dimension
from shelfcast.operators.daily import TimeSplit
from shelfcast.operators.features import (
    build_feature_table,
    materialize_model_inputs,
    get_model_input_columns,
)
from shelfcast.settings import ModelSettings, QuickModelSettings, Settings
from shelfcast.sources.scratch import materialize
from tests.builders import (
    calendar,
    column,
    day,
    day_literal,
    table,
    collect_sorted_tuples,
)

DAYS, CUTOFF = 200, 144
SMALL_MODEL_SETTINGS = Settings(
    model=ModelSettings(trees=4, learning_rate=0.3, max_depth=4, min_leaf_rows=5)
)
TEN_DAY_HORIZON_SETTINGS = replace(
    SMALL_MODEL_SETTINGS,
    forecast=replace(SMALL_MODEL_SETTINGS.forecast, horizon_days=10),
)


def make_synthetic_sales_rows():
    """Generate sales with a constant base level per series, plus ten units on weekends.

    Includes edge cases: duplicates, nulls, returns (negative units) and a short series.
    """
    rng = random.Random(6)
    rows = [
        (
            f"I{level}",
            f"S{level % 2}",
            "N",
            None,
            "D",
            day(n),
            level + 10 * (day(n).weekday() >= 5),
            price,
        )
        for level in range(-1, 11)
        for n in range(1, DAYS + 1)
        for price in [rng.choice([None, 2.0, 3.0])]
    ]
    return [
        *rows,
        *rows[:40],
        *[
            ("short", "S9", None, None, None, day(n), None, None)
            for n in range(130, 170)
        ],
    ]


@pytest.fixture(scope="module")
def feed(spark):
    return materialize(
        table(spark, make_synthetic_sales_rows(), schemas.DAILY_SALES), "feed"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return calendar_dimension(calendar(spark, DAYS))


@pytest.fixture(scope="module")
def features(feed, dimension):
    return materialize(build_feature_table(feed, dimension), "features")


@pytest.fixture(scope="module")
def split(features):
    return TimeSplit.of(features)


@pytest.fixture(scope="module")
def model(features, split):
    return DemandModel.fit(
        split.train(features),
        get_model_input_columns(features),
        SMALL_MODEL_SETTINGS.model,
    )


def collect_predictions(model, df):
    return column(model.predict(df), "predicted_units", schemas.SERIES_DATE_KEY)


def test_default_estimator_uses_documented_hyperparameters(spark):
    actual = {
        param.name: value
        for param, value in build_estimator().extractParamMap().items()
    }
    expected = dict(
        maxIter=300,
        stepSize=0.05,
        maxDepth=5,
        minInstancesPerNode=50,
        lossType="squared",
        seed=42,
    )
    assert (
        expected | dict(subsamplingRate=0.7, featureSubsetStrategy="0.7")
    ).items() <= actual.items()


def test_model_inputs_round_trip_without_storing_calendar_or_hierarchy_columns(
    spark, feed, features, dimension
):
    inputs_df = materialize_model_inputs(
        build_feature_table(feed, dimension), dimension
    )
    column_names = [
        *schemas.SERIES_DATE_KEY,
        "units_sold",
        *get_model_input_columns(features),
    ]
    assert get_model_input_columns(inputs_df) == get_model_input_columns(features)
    assert collect_sorted_tuples(inputs_df, *column_names) == collect_sorted_tuples(
        features, *column_names
    )
    assert not {"weekday", "is_sporting_event", "dept_id"} & set(
        spark.read.parquet(*inputs_df.inputFiles()).columns
    )


def test_model_learns_synthetic_signal(model, features, split):
    validation_rmse, min_prediction = (
        model.predict(split.validation(features))
        .agg(rmse(), F.min("predicted_units"))
        .first()
    )
    assert validation_rmse < 1.5
    assert min_prediction == 0


def test_split_counts_cover_every_internal_node(spark, model):
    counts = dict(model.split_counts(spark).collect())
    assert set(counts) == set(model.inputs)
    assert sum(counts.values()) == sum(tree.numNodes // 2 for tree in model.trees.trees)
    assert counts["year"] == counts["cat_id_enc"] == counts["has_event"] == 0


def test_loaded_model_matches_original_on_reordered_columns(
    spark, model, features, tmp_path
):
    model.save(str(tmp_path / "model"))
    loaded_model = DemandModel.load(spark, str(tmp_path / "model"))
    assert collect_predictions(
        loaded_model, features.select(*reversed(features.columns))
    ) == collect_predictions(model, features)


def test_truncated_model_matches_smaller_model_fit_on_repartitioned_rows(
    model, features, split
):
    two_tree_model = DemandModel.fit(
        split.train(features).repartition(5),
        model.inputs,
        replace(SMALL_MODEL_SETTINGS.model, trees=2),
    )
    assert collect_predictions(model.first_trees(2), features) == collect_predictions(
        two_tree_model, features
    )


@pytest.fixture
def binned(monkeypatch):
    """Force the binned training path used for large tables."""
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)


def test_binned_model_learns_signal_and_can_be_saved_and_truncated(
    spark, features, split, binned, tmp_path
):
    train_df = split.train(features)
    input_columns = get_model_input_columns(features)
    binned_model = DemandModel.fit(train_df, input_columns, SMALL_MODEL_SETTINGS.model)
    assert binned_model.predict(split.validation(features)).agg(rmse()).first()[0] < 1.5
    assert sum(dict(binned_model.split_counts(spark).collect()).values()) == sum(
        t.numNodes // 2 for t in binned_model.trees.trees
    )
    binned_model.save(str(tmp_path / "model"))
    assert collect_predictions(
        DemandModel.load(spark, str(tmp_path / "model")), features
    ) == collect_predictions(binned_model, features)
    two_tree_model = DemandModel.fit(
        train_df, input_columns, replace(SMALL_MODEL_SETTINGS.model, trees=2)
    )
    assert collect_predictions(
        binned_model.first_trees(2), features
    ) == collect_predictions(two_tree_model, features)


def test_training_matrix_stores_all_rows_in_under_40_bytes_per_row(features, binned):
    blocks = boosting.training_matrix(
        features, get_model_input_columns(features), SMALL_MODEL_SETTINGS.model.bins
    ).blocks.collect()
    assert sorted(value for *_, units in blocks for value in units) == sorted(
        column(features, "units_sold")
    )
    assert (
        sum(array.nbytes for block in blocks for array in block) < 40 * features.count()
    )


@pytest.mark.parametrize("bins", [255, 400])
def test_binned_model_matches_mllib_without_sampling(spark, binned, bins):
    cardinalities = {"a": 2, "b": 7, "c": 1, "d": bins - 50, "e": 4, "f": 30}
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), {cardinality}) as {name}"
        for name, cardinality in cardinalities.items()
    ]
    features_df = spark.range(3000).selectExpr(
        "id as item_id", "'S' as store_id", "date'2024-01-01' as date", *feature_exprs
    )
    train_df = features_df.withColumn(
        "units_sold", F.expr("40 * a * b + d + e * f + pmod(hash(item_id), 90)")
    )
    settings = ModelSettings(
        trees=3, learning_rate=0.2, row_sample=1, column_sample=1, bins=bins
    )
    estimator = build_estimator(settings)
    assembled_df = train_df.withColumn(
        estimator.getFeaturesCol(), array_to_vector(matrix.feature_array(cardinalities))
    )
    expected = collect_predictions(
        DemandModel(list(cardinalities), estimator.fit(assembled_df)), train_df
    )
    assert collect_predictions(
        DemandModel.fit(train_df, list(cardinalities), settings), train_df
    ) == approx(expected, abs=1e-4)


def test_distributed_fit_matches_single_task_fit(features, split, binned, monkeypatch):
    train_df = split.train(features)
    input_columns = get_model_input_columns(features)
    settings = replace(SMALL_MODEL_SETTINGS.model, trees=7, max_depth=3)
    expected = collect_predictions(
        DemandModel.fit(train_df, input_columns, settings), features
    )
    monkeypatch.setattr(matrix, "_tasks", lambda *_: 3)
    monkeypatch.setattr(growing, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(growing, "_TREES_PER_LINEAGE", 4)
    assert (
        collect_predictions(
            DemandModel.fit(train_df.repartition(7), input_columns, settings), features
        )
        == expected
    )


@pytest.mark.parametrize("pieces", [1, 7])
def test_barrier_fit_builds_same_trees_without_per_level_jobs(
    spark, features, split, monkeypatch, pieces
):
    """With a single input partition, only one task receives rows."""
    train_df = split.train(features).repartition(pieces)
    settings = replace(SMALL_MODEL_SETTINGS.model, trees=30)

    def fit_trees():
        training_matrix = matrix.binned_matrix(
            train_df, get_model_input_columns(features), settings.bins
        )
        return [
            [tree.tolist() for tree in trees]
            for trees in growing.fit_trees_by_rate(
                training_matrix, settings, (0.05, 0.3)
            )
        ]

    expected = fit_trees()
    monkeypatch.setattr(matrix, "_tasks", lambda _, cores: min(cores, 3))
    monkeypatch.setattr(
        growing._CachedBlocks,
        "total",
        lambda *_: pytest.fail("a level took a job of its own"),
    )
    assert fit_trees() == expected


def test_task_count_is_capped_at_core_count_until_rows_exceed_task_capacity():
    assert [
        matrix._tasks(millions * 10**6, 10) for millions in (1, 2, 40, 160, 161)
    ] == [1, 4, 10, 10, 50]


def test_fit_builds_same_trees_when_barrier_stage_is_unavailable(
    features, split, binned, monkeypatch
):
    train_df = split.train(features)
    input_columns = get_model_input_columns(features)
    settings = replace(SMALL_MODEL_SETTINGS.model, trees=7)
    expected = collect_predictions(
        DemandModel.fit(train_df, input_columns, settings), features
    )
    monkeypatch.setattr(matrix, "_tasks", lambda *_: 2)
    monkeypatch.setattr("shelfcast.sources.files.mounted_path", lambda *_: None)
    assert (
        collect_predictions(
            DemandModel.fit(train_df, input_columns, settings), features
        )
        == expected
    )


def test_histograms_compute_counts_and_sums_in_single_pass(monkeypatch):
    monkeypatch.delattr(np, "bincount")
    block = (
        np.array([[0, 2, 2], [1, 1, 0]], np.uint8),
        np.arange(3, dtype=np.uint32),
        np.array([0.5, -2.0, 8.0]),
    )
    root = np.array([(0, 0, *growing._NO_SPLIT)], growing._NODE)
    ((counts, sums),) = growing._compute_histograms(
        root, [0], np.ones(2, np.uint32), 1.0, 3, block, []
    ).tolist()
    assert counts == [[1, 0, 2], [1, 2, 0]]
    assert sums == [[0.5, 0, 6], [8, -1.5, 0]]


def test_merge_runs_aggregates_consecutive_rows_in_same_bin():
    bin_indices = np.repeat(np.array([3, 0, 3], np.uint8), [40, 1, 59])
    packed_stats = 1 + 1j * np.arange(100)
    merged = [
        array.tolist() for array in growing._merge_runs(bin_indices, packed_stats)
    ]
    assert merged == [[3, 0, 3], [40 + 780j, 1 + 40j, 59 + 4130j]]
    assert growing._merge_runs(np.arange(100), packed_stats)[1] is packed_stats
    assert len(growing._merge_runs(bin_indices[:0], packed_stats[:0])[0]) == 0


def test_fit_without_training_rows_raises(features):
    with pytest.raises(MissingInputError, match="no training rows"):
        DemandModel.fit(
            features.filter(F.lit(False)), get_model_input_columns(features)
        )


class TestModelPerStore:
    SETTINGS = replace(
        SMALL_MODEL_SETTINGS,
        quick_model=QuickModelSettings(trees=4, learning_rate=0.5, concurrent_fits=2),
    )

    @pytest.fixture(scope="class")
    @classmethod
    def stores(cls, features):
        return collect_sorted_tuples(
            per_store.compare_store_models(
                features, get_model_input_columns(features), cls.SETTINGS
            )
        )

    def test_store_models_use_all_rows_and_outperform_baseline(self, stores):
        assert [store[:3] for store in stores] == [
            (store_id, 6 * (CUTOFF - 28), 6 * 28) for store_id in ("S0", "S1")
        ]
        assert all(
            model_rmse < baseline_rmse / 3 for *_, model_rmse, baseline_rmse in stores
        )

    def test_store_rmse_matches_standalone_fit(self, stores, features, split):
        store_df = features.filter("store_id = 'S1'")
        model = DemandModel.fit(
            split.train(store_df),
            get_model_input_columns(features),
            self.SETTINGS.quick_fit,
        )
        assert stores[1][3] == approx(
            model.predict(split.validation(store_df)).agg(rmse()).first()[0], rel=1e-12
        )

    def test_small_stores_in_large_dataset_share_a_job_and_match_large_store_metrics(
        self, stores, features, monkeypatch
    ):
        def compare_with_overrides(**overrides):
            with monkeypatch.context() as patcher:
                for name, value in {"MLLIB_ROWS": 0, **overrides}.items():
                    patcher.setattr(per_store, name, value)
                return collect_sorted_tuples(
                    per_store.compare_store_models(
                        features, get_model_input_columns(features), self.SETTINGS
                    )
                )

        shared_job_results = compare_with_overrides(DemandModel=None)
        assert [store[:3] for store in shared_job_results] == [
            store[:3] for store in stores
        ]
        assert all(
            model_rmse < baseline_rmse / 3
            for *_, model_rmse, baseline_rmse in shared_job_results
        )
        assert compare_with_overrides(_SMALL_STORE_ROWS=1) == [
            (*store[:3], *(approx(metric, rel=1e-12) for metric in store[3:]))
            for store in shared_job_results
        ]
