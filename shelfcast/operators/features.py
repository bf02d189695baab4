"""Model features per series and day. To avoid target leakage, none uses units sold on or after its own day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import safe_divide, zero_if_null
from shelfcast.operators.calendar import (
    DATE_FEATURES,
    EVENT_FEATURES,
    join_calendar_features,
    get_snap_columns,
)
from shelfcast.operators.codes import (
    CODE_COLUMNS,
    select_distinct_series,
    encode_ids,
    build_id_dictionary,
)
from shelfcast.operators.daily import series_date_window, select_reported_sales
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.schemas import HIERARCHY_COLUMNS, ID_COLUMNS
from shelfcast.settings import PRICE_WINDOW_ROWS, SUM_WINDOW_ROWS, FeatureSettings
from shelfcast.sources.scratch import materialize

# Non-key columns of the daily sales that features are derived from.
SOURCE_COLUMNS = [*HIERARCHY_COLUMNS, "units_sold", "sell_price"]

SUM_FEATURE = "units_sold_7d_sum"
PRICE_FEATURES = [
    "price_lag1",
    "price_change",
    "price_rolling_mean_4wk",
    "price_discount_proxy",
]

# Squares of units up to this magnitude can be summed over all possible dates without overflowing a bigint.
_OUTLIER_UNITS_THRESHOLD = 100_000
_DECIMAL_INTEGER_TYPE = "decimal(19,0)"


def get_demand_feature_names(settings: FeatureSettings) -> list[str]:
    rolling_names = [
        f"rolling_{statistic}_{size}d"
        for size in settings.windows
        for statistic in ("mean", "std")
    ]
    return [*[f"lag_{lag}" for lag in settings.lags], *rolling_names, SUM_FEATURE]


def get_model_input_columns(
    features: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> list[str]:
    """Return the tree model's input columns in order, limited to those present in ``features``."""
    calendar_cols = [*DATE_FEATURES, *EVENT_FEATURES, *get_snap_columns(features)]
    input_cols = [
        *get_demand_feature_names(settings),
        *calendar_cols,
        "sell_price",
        *PRICE_FEATURES,
        *CODE_COLUMNS,
    ]
    return [name for name in input_cols if name in features.columns]


def add_demand_features(
    sales: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add lags, and the rolling mean, sample standard deviation and weekly sum of the preceding rows.

    Spark recomputes a sliding frame for every row. Differences of running totals cost the same for any
    window size, and they are exact because units are integers.
    """
    return sales.withColumns(_demand_window_exprs(settings)).select(
        *sales.columns, *alias_columns(_demand_feature_exprs(settings))
    )


def _demand_window_exprs(
    settings: FeatureSettings, has_outliers: bool = True
) -> dict[str, Column]:
    """Build window expressions for the lags and for the running totals at both ends of each rolling window.

    The expressions are independent of each other, so Spark evaluates them in a single pass.
    """
    exprs = {
        f"lag_{lag}": F.lag("units_sold", lag).over(series_date_window())
        for lag in settings.lags
    }
    for offset in (0, *settings.windows, SUM_WINDOW_ROWS):
        window = series_date_window().rowsBetween(
            Window.unboundedPreceding, -1 - offset
        )
        exprs |= {
            f"{name}_{offset}": F.sum(term).over(window)
            for name, term in _running_total_terms(has_outliers).items()
        }
    return exprs | {"rows_before": F.row_number().over(series_date_window()) - 1}


def _is_ordinary() -> Column:
    return F.col("units_sold").between(
        -_OUTLIER_UNITS_THRESHOLD, _OUTLIER_UNITS_THRESHOLD
    )


def _running_total_terms(has_outliers: bool) -> dict[str, Column]:
    """Return each row's contribution to the running totals.

    Only outliers, such as a barcode entered as units, incur the cost of decimal arithmetic.
    """
    units = F.col("units_sold")
    is_in_range = _is_ordinary()
    if not has_outliers:
        return {"total_units": units, "total_squares": units * units}
    return {
        "total_units": units,
        "total_squares": F.when(is_in_range, units * units).otherwise(0),
        "total_huge_squares": F.when(~is_in_range, _square_as_decimal(units)),
    }


def _demand_feature_exprs(
    settings: FeatureSettings, has_outliers: bool = True
) -> dict[str, Column]:
    """Build the demand feature expressions from the columns defined by ``_demand_window_exprs``."""
    exprs = {f"lag_{lag}": F.col(f"lag_{lag}").cast("double") for lag in settings.lags}
    for window_size in settings.windows:
        count = F.least("rows_before", F.lit(window_size))
        sum_units, *sums_of_squares = (
            _trailing_sum(name, window_size)
            for name in _running_total_terms(has_outliers)
        )
        exprs[f"rolling_mean_{window_size}d"] = safe_divide(sum_units, count)
        exprs[f"rolling_std_{window_size}d"] = _sample_stddev(
            count, sum_units, *sums_of_squares
        )
    return exprs | {
        SUM_FEATURE: _trailing_sum("total_units", SUM_WINDOW_ROWS).cast("double")
    }


def _trailing_sum(total_name: str, window_size: int) -> Column:
    return F.col(f"{total_name}_0") - zero_if_null(f"{total_name}_{window_size}")


def _square_as_decimal(value: Column) -> Column:
    return value.cast(_DECIMAL_INTEGER_TYPE) * value.cast(_DECIMAL_INTEGER_TYPE)


def _sample_stddev(
    count: Column,
    sum_units: Column,
    sum_squares: Column,
    sum_outlier_squares: Column | None = None,
) -> Column:
    numerator = (count * sum_squares - sum_units * sum_units).cast("double")
    if sum_outlier_squares is not None:
        decimal_numerator = count * (
            sum_squares + sum_outlier_squares
        ) - _square_as_decimal(sum_units)
        numerator = F.when(sum_outlier_squares.isNull(), numerator).otherwise(
            decimal_numerator.cast("double")
        )
    return F.when(count > 1, F.sqrt(numerator / (count * (count - 1.0)))).otherwise(0.0)


def usual_price() -> Column:
    """Return the mean non-null price over the series' preceding four weeks of rows."""
    return F.avg("sell_price").over(
        series_date_window().rowsBetween(-PRICE_WINDOW_ROWS, -1)
    )


def add_price_features(sales: DataFrame) -> DataFrame:
    """Add the previous price, the price change, the rolling mean price and the ratio of the price to that mean.

    Nulls, including those in ``sell_price``, are filled last, so a first price does not look like a jump from 0.
    """
    return (
        sales.withColumns(_price_window_exprs())
        .withColumns(_price_feature_exprs())
        .select(*sales.columns, *PRICE_FEATURES)
    )


def _price_window_exprs() -> dict[str, Column]:
    return {
        "price_lag1": F.lag("sell_price").over(series_date_window()),
        "price_rolling_mean_4wk": usual_price(),
    }


def _price_feature_exprs() -> dict[str, Column]:
    """Build the price feature expressions from the columns defined by ``_price_window_exprs``."""
    price = F.col("sell_price")
    return {
        **{
            name: zero_if_null(name)
            for name in ("sell_price", "price_lag1", "price_rolling_mean_4wk")
        },
        "price_change": zero_if_null(price - F.col("price_lag1")),
        "price_discount_proxy": F.coalesce(
            F.try_divide(price, "price_rolling_mean_4wk"), F.lit(1.0)
        ),
    }


def is_warmup_row(settings: FeatureSettings) -> Column:
    """Return whether a row is too early in its series to have every lag."""
    return F.col(f"lag_{settings.warmup_rows}").isNull()


def drop_warmup_rows(
    features: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    return features.filter(~is_warmup_row(settings))


def add_all_features(
    sales: DataFrame,
    calendar_dim: DataFrame,
    series: DataFrame,
    id_dictionary: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    has_outliers: bool = True,
) -> DataFrame:
    """Add demand, calendar, price and id features to every row of ``sales``, including warm-up rows.

    ``series`` and ``id_dictionary`` come from the ``codes`` module. Demand and price features share one window,
    as each additional one would buffer and copy every row again. Set ``has_outliers`` to false only if all units
    are known to be within the outlier threshold; the window then skips the decimal totals.
    """
    windowed = sales.withColumns(
        _demand_window_exprs(settings, has_outliers) | _price_window_exprs()
    )
    features = windowed.withColumns(
        _demand_feature_exprs(settings, has_outliers) | _price_feature_exprs()
    )
    joined = join_calendar_features(
        encode_ids(features, series, id_dictionary), calendar_dim
    )
    calendar_cols = [*DATE_FEATURES, *get_snap_columns(calendar_dim), *EVENT_FEATURES]
    base_cols = [*ID_COLUMNS, "date", "units_sold", "sell_price"]
    return joined.select(
        *base_cols,
        *get_demand_feature_names(settings),
        *calendar_cols,
        *PRICE_FEATURES,
        *CODE_COLUMNS,
    )


def build_feature_table(
    raw_sales: DataFrame,
    calendar_dim: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    keep_warmup: bool = False,
) -> DataFrame:
    """Build the feature table from raw daily sales, which may contain duplicates and null units.

    Ids are encoded with a dictionary built from the same input.
    """
    series = select_distinct_series(raw_sales)
    sales = deduplicate_by_series(select_reported_sales(raw_sales, SOURCE_COLUMNS))
    has_outliers = raw_sales.filter(~_is_ordinary()).count() > 0
    features = add_all_features(
        sales, calendar_dim, series, build_id_dictionary(series), settings, has_outliers
    )
    return features if keep_warmup else drop_warmup_rows(features, settings)


def materialize_model_inputs(features: DataFrame, calendar_dim: DataFrame) -> DataFrame:
    """Materialize the key, units and model inputs of a feature table for jobs that read them several times.

    Writing the columns takes as long as computing them, so the hierarchy is stored only in encoded form, and the
    calendar features, which depend only on the date, are joined back on read.
    """
    calendar_cols = [*DATE_FEATURES, *get_snap_columns(calendar_dim), *EVENT_FEATURES]
    return join_calendar_features(
        materialize(features.drop(*HIERARCHY_COLUMNS, *calendar_cols), "features"),
        calendar_dim,
    )
