"""ABC revenue classification and demand pattern segmentation of series, used to prioritize planning."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import array_literal
from shelfcast.functions.numeric import round_half_even
from shelfcast.operators.ranking import add_running_total
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize

# Cumulative revenue thresholds for classes A and B, as percentages of the chain's total.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Demand pattern thresholds (Syntetos, Boylan and Croston, 2005).
INTERMITTENT_INTERVAL = 1.32
ERRATIC_CV2 = 0.49

_PATTERN_DECIMALS = 9


def segment_assortment(
    fact: DataFrame, panel_dates: Sequence[datetime.date]
) -> DataFrame:
    """Compute each series' revenue rank, ABC class and demand pattern. ``panel_dates`` are the dates ``fact`` covers.

    A series is intermittent if its mean demand interval is long, erratic if its demand size varies widely, and lumpy
    if both apply.
    """
    is_sale = F.col("units_sold") > 0
    sale_units = F.when(is_sale, F.col("units_sold"))
    sale_date = F.when(is_sale, F.col("date"))
    dates = array_literal(panel_dates, "date")
    span = (
        F.array_position(dates, F.max(sale_date))
        - F.array_position(dates, F.min(sale_date))
        + 1
    )
    series_stats = fact.groupBy(*SERIES_KEY).agg(
        round_half_even(100 * F.sum("revenue_estimate"), 0)
        .cast("bigint")
        .alias("cents"),
        F.count(sale_units).alias("selling_days"),
        F.round(F.try_divide(span, F.count(sale_units)), _PATTERN_DECIMALS).alias(
            "mean_interval"
        ),
        F.round(
            F.var_pop(sale_units) / F.pow(F.avg(sale_units), 2), _PATTERN_DECIMALS
        ).alias("size_cv2"),
    )
    ranked = add_running_total(
        materialize(series_stats, "series"), [F.desc("cents"), *SERIES_KEY], "cents"
    )

    preceding = 100 * F.col("total_before")
    total = F.col("total")
    value_class = F.when(preceding < CLASS_A_PERCENT * total, "A").when(
        preceding < CLASS_B_PERCENT * total, "B"
    )
    is_intermittent = F.col("mean_interval") >= INTERMITTENT_INTERVAL
    is_erratic = F.col("size_cv2") >= ERRATIC_CV2
    pattern = (
        F.when(F.col("selling_days") == 0, "unsold")
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return ranked.select(
        *SERIES_KEY,
        (F.col("cents") / 100).alias("revenue"),
        F.col("rank").alias("revenue_rank"),
        value_class.otherwise("C").alias("value_class"),
        "selling_days",
        "mean_interval",
        "size_cv2",
        pattern.alias("pattern"),
    )
