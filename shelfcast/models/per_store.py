"""Per-store tree models, each fitted on the full training set of a single store.

Training is distributed, a few stores at a time, so no store has to be sampled or fit in a single task. This costs one
Spark job per tree level for every store. When the chain has more than ``MLLIB_ROWS`` training rows, the features are
therefore binned and the small stores are fitted in parallel in one job, each within a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.metrics import rmse
from shelfcast.functions.numeric import floor_at_zero
from shelfcast.models.boosting import MLLIB_ROWS, DemandModel, training_matrix
from shelfcast.models.growing import (
    fit_trees_locally,
    predict_leaves,
    to_executor_settings,
)
from shelfcast.models.matrix import (
    Bins,
    binned_matrix,
    example_columns,
    in_binning_sample,
)
from shelfcast.operators.daily import (
    TimeSplit,
    filter_trailing_days,
    filter_through_date,
)
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.ranking import add_row_number
from shelfcast.schemas import SERIES_KEY
from shelfcast.session import get_shuffle_partitions
from shelfcast.settings import Settings
from shelfcast.sources.scratch import materialize, create_temp_dir
from shelfcast.sources.tables import create_empty_table

_SCORED = "item_id string, store_id string, units_sold bigint, predicted_units double"

# The features for this many rows take about 150 MB.
_SMALL_STORE_ROWS = 500_000


def compare_store_models(
    features: DataFrame, inputs: list[str], settings: Settings = Settings()
) -> DataFrame:
    """Compare the validation RMSE of each store's quick model with that of the moving-average baseline.

    Rows are scored one step ahead, and only for series that have a moving average.
    """
    split = TimeSplit.of(features, settings.forecast)
    rows = filter_through_date(features, split.validation_end).withColumn(
        "is_train", F.col("date") <= split.train_end
    )
    counts = rows.groupBy("store_id").agg(
        F.count_if("is_train").alias("train_rows"), F.count("*").alias("all_rows")
    )
    stores = materialize(
        counts.filter("train_rows > 0 and train_rows < all_rows"), "store-sizes"
    )
    use_binning = (stores.agg(F.sum("train_rows")).first()[0] or 0) > MLLIB_ROWS
    is_small = F.lit(use_binning) & (F.col("all_rows") <= _SMALL_STORE_ROWS)
    large_stores = add_row_number(stores.filter(~is_small), [], "store_id", "number")
    large_store_rows = rows.join(
        broadcast_if_small(large_stores.select("store_id", "number")), "store_id"
    )
    scored = _score_stores(
        large_store_rows, large_stores.count(), inputs, settings, use_binning
    )
    if use_binning:
        scored = scored.unionByName(
            _score_small_stores(rows, stores.filter(is_small), inputs, settings)
        )

    recent = filter_trailing_days(
        split.train(features), split.train_end, settings.forecast.average_days
    )
    baselines = recent.groupBy(*SERIES_KEY).agg(
        floor_at_zero(F.avg("units_sold")).alias("baseline")
    )
    metrics = (
        scored.join(hint_sort_merge(baselines), SERIES_KEY)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_obs"),
            rmse().alias("rmse"),
            rmse("baseline").alias("baseline_rmse"),
        )
    )
    return stores.select("store_id", "train_rows").join(
        hint_sort_merge(metrics), "store_id"
    )


def _score_small_stores(
    rows: DataFrame, stores: DataFrame, inputs: list[str], settings: Settings
) -> DataFrame:
    params = to_executor_settings(settings.quick_fit)
    output_columns = [*SERIES_KEY, "units_sold"]

    def score_store(examples: pa.Table) -> pa.Table:
        is_train = examples["is_train"].to_numpy()
        train = examples.filter(is_train)
        validation = examples.filter(~is_train)
        bins = Bins(
            train.filter(in_binning_sample(train["draw"].to_numpy(), len(train))),
            params.bins,
        )
        trees, (codes, _, _) = fit_trees_locally(
            [bins.encode(train)], bins, params
        ), bins.encode(validation)
        predicted = sum(tree["value"][predict_leaves(tree, codes)] for tree in trees)
        return validation.select(output_columns).append_column(
            "predicted_units", pa.array(np.maximum(predicted, 0.0))
        )

    num_tasks = max(
        get_shuffle_partitions(rows),
        (stores.agg(F.sum("all_rows")).first()[0] or 0) // _SMALL_STORE_ROWS,
    )
    store_rows = rows.join(
        broadcast_if_small(stores.select("store_id")), "store_id", "left_semi"
    )
    examples = store_rows.select(
        *SERIES_KEY, "is_train", *example_columns(inputs)
    ).repartition(num_tasks, "store_id")
    return examples.groupBy("store_id").applyInArrow(score_store, _SCORED)


def _score_stores(
    rows: DataFrame,
    num_stores: int,
    inputs: list[str],
    settings: Settings,
    use_binning: bool,
) -> DataFrame:
    """Fit and score each store. Rows are first written partitioned by ``number``, so each fit reads one partition."""
    spark = rows.sparkSession
    if not num_stores:
        return create_empty_table(spark, _SCORED)
    temp_dir = create_temp_dir(spark, "stores")
    rows.hint("rebalance", "number").write.partitionBy("number").parquet(
        f"{temp_dir}/rows"
    )

    def score_store(store_number: int) -> None:
        store = spark.read.schema(rows.drop("number").schema).parquet(
            f"{temp_dir}/rows/number={store_number}"
        )
        matrix = (binned_matrix if use_binning else training_matrix)(
            store.filter("is_train"), inputs, settings.model.bins
        )
        model = DemandModel.fit_matrix(matrix, inputs, settings.quick_fit)
        scored = model.predict(store.filter(~F.col("is_train"))).select(
            *SERIES_KEY, "units_sold", "predicted_units"
        )
        scored.write.parquet(f"{temp_dir}/scored/number={store_number}")

    map_concurrently(
        spark,
        score_store,
        range(1, num_stores + 1),
        settings.quick_model.concurrent_fits,
    )
    return spark.read.parquet(f"{temp_dir}/scored").drop("number")
