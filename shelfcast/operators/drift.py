"""Feature drift detection relative to the model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import array_literal
from shelfcast.functions.numeric import round_half_even, zero_if_null
from shelfcast.operators.daily import TimeSplit
from shelfcast.operators.features import PRICE_FEATURES, get_demand_feature_names
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import add_running_total
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import materialize

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty in either period.
MIN_BIN_SHARE = 0.0001

# By the usual rule of thumb, a PSI above this calls for retraining.
RETRAIN_PSI_THRESHOLD = 0.25


def get_monitored_features(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the names of the demand and price features.

    Calendar features are excluded because they differ between any two periods, and ids because they are categorical.
    """
    return [*get_demand_feature_names(settings), "sell_price", *PRICE_FEATURES]


def feature_drift(
    features: DataFrame,
    feature_names: Sequence[str],
    split: TimeSplit,
    quantiles: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between the training and test periods.

    Bin edges are the exact ``quantiles`` of the training values, rounded to six decimals and with nulls filled with 0
    as they are for the model. Duplicate edges are merged, and ``n_bins`` is the resulting number of bins. The result is
    empty if either period is empty.

    The input is scanned once and aggregated to counts per distinct value. A value's bin follows from the number of
    training rows below it, so the edges are never collected to the driver, and partial aggregation reduces a heavily
    skewed value to one row per task.
    """
    period = split.label()
    values = F.array(
        *[round_half_even(zero_if_null(name), 6) for name in feature_names]
    )
    unpivoted = features.filter(period != "validation").select(
        (period == "train").alias("is_train"),
        F.posexplode(values).alias("number", "value"),
    )
    value_counts = unpivoted.groupBy("number", "value").agg(
        F.count_if("is_train").alias("train"),
        F.count_if(~F.col("is_train")).alias("recent"),
    )
    value_counts = materialize(value_counts, "value-counts")
    row_counts = value_counts.groupBy("number").agg(
        F.sum("train").alias("train_rows"), F.sum("recent").alias("recent_rows")
    )
    row_counts = broadcast_if_small(
        row_counts.filter("train_rows > 0 and recent_rows > 0")
    )

    # The running total spans all features, so subtract the training rows counted once for each preceding feature.
    rows_below = F.col("total_before") - F.col("number") * F.col("train_rows")
    bin_index = F.least(
        F.call_function("div", quantiles * rows_below, F.col("train_rows")),
        F.lit(quantiles - 1),
    )
    group_cols = ["number", "train_rows", "recent_rows"]
    bin_counts = (
        add_running_total(value_counts, ["number", "value"], "train")
        .join(row_counts, "number")
        .groupBy(*group_cols, bin_index.alias("cuts_below"))
        .agg(F.sum("train").alias("train"), F.sum("recent").alias("recent"))
    )
    shares = (F.col(name) / F.col(f"{name}_rows") for name in ("train", "recent"))
    train_share, recent_share = (
        F.greatest(share, F.lit(MIN_BIN_SHARE)) for share in shares
    )
    psi_by_feature = bin_counts.groupBy(*group_cols).agg(
        (F.count_if(F.col("cuts_below") < quantiles - 1) + 1)
        .cast("int")
        .alias("n_bins"),
        F.sum((recent_share - train_share) * F.log(recent_share / train_share)).alias(
            "psi"
        ),
    )
    feature_name = F.get(array_literal(feature_names, "string"), "number")
    return psi_by_feature.select(
        feature_name.alias("feature"), "train_rows", "recent_rows", "n_bins", "psi"
    )
