"""Demand driver analysis: weekday seasonality, trends, calendar effects and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns, unpivot_columns
from shelfcast.functions.dates import DAYS_PER_WEEK, in_trailing_window
from shelfcast.functions.hierarchy import LEVEL_COLUMNS, level_members, unknown_if_null
from shelfcast.functions.numeric import safe_divide, round_half_even, zero_if_null
from shelfcast.operators.calendar import (
    EVENT_FEATURES,
    EVENT_TYPES,
    join_calendar_features,
    get_snap_columns,
)
from shelfcast.operators.features import (
    add_demand_features,
    drop_warmup_rows,
    usual_price,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import PRICE_WINDOW_ROWS, FeatureSettings

# Exactly 52 weeks, so that year-over-year comparisons align on weekday.
_DAYS_PER_RETAIL_YEAR = 364

# Ratios of price to trailing mean price below or above these thresholds count as a discount or a markup.
DISCOUNT_RATIO_THRESHOLD = 0.9
MARKUP_RATIO_THRESHOLD = 1.1

# Expected demand at or below this is treated as zero: sales and returns have cancelled out.
_UNITS_EPSILON = 0.001

# Distinct counts use HyperLogLog sketches with 2**14 buckets, for a standard error below 1%.
_SKETCH_BITS = 14


def weekday_demand_profile(sales: DataFrame) -> DataFrame:
    """Return each series' mean units per weekday, its overall mean and the ratio of the two."""
    weekday_totals = sales.groupBy(*SERIES_KEY, F.weekday("date").alias("weekday")).agg(
        F.count("*").alias("n_days"), F.sum("units_sold").alias("units")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    means = weekday_totals.withColumns(
        {
            "weekday_mean": F.col("units") / F.col("n_days"),
            "series_mean": F.sum("units").over(series_window)
            / F.sum("n_days").over(series_window),
        }
    )
    return means.withColumn(
        "weekday_index", safe_divide(F.col("weekday_mean"), F.col("series_mean"))
    ).drop("units")


def demand_trend(sales: DataFrame, end_date: Column, days: int = 28) -> DataFrame:
    """Compare each series' mean over the ``days`` ending on ``end_date`` with the prior period and a year earlier."""
    periods = {
        name: in_trailing_window(F.date_sub(end_date, days_back), days)
        for name, days_back in (
            ("recent_mean", 0),
            ("prior_mean", days),
            ("year_ago_mean", _DAYS_PER_RETAIL_YEAR),
        )
    }
    mean_exprs = {
        name: F.avg(F.when(in_period, F.col("units_sold")))
        for name, in_period in periods.items()
    }
    series_means = sales.groupBy(*SERIES_KEY).agg(*alias_columns(mean_exprs))
    recent = F.col("recent_mean")
    return series_means.withColumns(
        {
            "trend_ratio": safe_divide(recent, F.col("prior_mean")),
            "year_ratio": safe_divide(recent, F.col("year_ago_mean")),
        }
    )


def weekly_sales_rollup(sales_fact: DataFrame) -> DataFrame:
    """Aggregate weekly units and revenue by store, state, department and category, and for the whole chain."""
    sum_exprs = [F.sum(name).alias(name) for name in ("units_sold", "revenue_estimate")]
    base_totals = sales_fact.groupBy("wm_yr_wk", *LEVEL_COLUMNS.values()).agg(
        F.count("*").alias("series_days"), *sum_exprs
    )
    return (
        base_totals.select("*", unpivot_columns(level_members(), "level", "member"))
        .groupBy("wm_yr_wk", "level", unknown_if_null("member").alias("member"))
        .agg(F.sum("series_days").alias("series_days"), *sum_exprs)
    )


def calendar_demand_uplift(sales: DataFrame, calendar_dim: DataFrame) -> DataFrame:
    """Compare mean demand on weekends, event days and SNAP days with all other days, per state and category."""
    group_cols = ["state_id", "cat_id"]
    daily_totals = (
        sales.dropna(subset=group_cols)
        .groupBy(*group_cols, "date")
        .agg(F.count("*").alias("series_days"), F.sum("units_sold").alias("units"))
    )
    flag_cols = {
        "weekend": "is_weekend",
        **{
            event_type.lower(): name
            for event_type, name in zip(EVENT_TYPES, EVENT_FEATURES, strict=True)
        },
        **{name: name for name in get_snap_columns(calendar_dim)},
    }
    signals = {signal: F.col(name).eqNullSafe(1) for signal, name in flag_cols.items()}
    unpivoted = join_calendar_features(daily_totals, calendar_dim).select(
        "*", unpivot_columns(signals, "signal", "is_on")
    )

    def sum_if(name: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(name))))

    is_on = F.col("is_on")
    means = unpivoted.groupBy(*group_cols, "signal").agg(
        sum_if("series_days", is_on).alias("signal_days"),
        safe_divide(sum_if("units", is_on), sum_if("series_days", is_on)).alias(
            "signal_mean"
        ),
        safe_divide(sum_if("units", ~is_on), sum_if("series_days", ~is_on)).alias(
            "other_mean"
        ),
    )
    return means.withColumn(
        "uplift", safe_divide(F.col("signal_mean"), F.col("other_mean"))
    )


def discount_demand_uplift(sales: DataFrame) -> DataFrame:
    """Compare units sold at discounted, regular and raised prices with each series' rolling mean, per department."""
    settings = FeatureSettings(lags=(PRICE_WINDOW_ROWS,), windows=(PRICE_WINDOW_ROWS,))
    features = add_demand_features(sales, settings).withColumn(
        "usual_price", usual_price()
    )
    ratio = round_half_even(safe_divide(F.col("sell_price"), F.col("usual_price")), 9)
    band = (
        F.when(ratio < DISCOUNT_RATIO_THRESHOLD, "discount")
        .when(ratio > MARKUP_RATIO_THRESHOLD, "raised")
        .otherwise("regular")
    )
    valid_rows = drop_warmup_rows(features, settings).filter(
        F.col("dept_id").isNotNull() & ratio.isNotNull()
    )
    band_totals = valid_rows.groupBy("dept_id", band.alias("price_band")).agg(
        F.count("*").alias("series_days"),
        F.sum("units_sold").alias("units_sold"),
        F.sum(f"rolling_mean_{PRICE_WINDOW_ROWS}d").alias("expected_units"),
    )
    return band_totals.withColumn(
        "uplift",
        safe_divide(F.col("units_sold"), F.col("expected_units"), above=_UNITS_EPSILON),
    )


def price_elasticity(sales_fact: DataFrame) -> DataFrame:
    """Estimate each item's elasticity as the regression slope of log weekly units on log price.

    Only complete weeks with positive sales and price are used. Both variables are mean-centred per series before
    stores are pooled, so that differences in price level or volume between stores do not bias the slope.
    """
    weekly_sales = (
        sales_fact.filter(F.col("sell_price") > 0)
        .groupBy(*SERIES_KEY, "wm_yr_wk")
        .agg(
            F.count("*").alias("days"),
            F.sum("units_sold").alias("units"),
            F.max("sell_price").alias("price"),
        )
        .filter((F.col("days") == DAYS_PER_WEEK) & (F.col("units") > 0))
    )
    log_units = F.log("units")
    log_price = F.log("price")
    series_stats = weekly_sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_obs"),
        F.regr_sxy(log_units, log_price).alias("covariation"),
        F.regr_sxx(log_units, log_price).alias("price_variation"),
    )
    slope = safe_divide(F.sum("covariation"), F.sum("price_variation"))
    return series_stats.groupBy("item_id").agg(
        F.sum("n_obs").alias("n_obs"),
        F.count("*").alias("store_count"),
        round_half_even(slope, 6).alias("elasticity"),
    )


def approx_active_assortment(raw_sales: DataFrame) -> DataFrame:
    """Estimate the distinct items, stores and series with sales, per month and category. Duplicates have no effect."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return (
        raw_sales.filter(F.col("units_sold") > 0)
        .groupBy(
            F.trunc("date", "month").alias("month_start"),
            unknown_if_null("cat_id").alias("category"),
        )
        .agg(
            approx_distinct("item_id").alias("item_count"),
            approx_distinct("store_id").alias("store_count"),
            approx_distinct(*SERIES_KEY).alias("series_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
