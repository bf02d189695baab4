"""Shelf price operators: upload validation, price change detection and as-of joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import split_fields, unquote
from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.calendar import join_week_start
from shelfcast.operators.daily import filter_through_date
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.schemas import PRICE_KEY, SERIES_KEY
from shelfcast.sources.scratch import materialize

STATUS_ACCEPTED = "ok"

_HEADER_LINE_NO = 1
_FIELD_TYPES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}
_WEEK_PATTERN = r"\A[0-9]{1,18}\z"
_PRICE_PATTERN = r"\A(?:[0-9]++(?:\.[0-9]++)?)?\z"


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Assign a validation ``status`` to each non-header line and parse accepted lines into typed columns.

    Fields are resolved by name from each file's header. Headers are reduced to five integers per file before
    the join, so the lines of a large file never have to be grouped into one partition.
    """
    tokenized = lines.withColumn("fields", split_fields(F.col("line")))
    is_header = F.col("line_no") == _HEADER_LINE_NO
    layouts = materialize(_parse_header_layouts(tokenized.filter(is_header)), "layouts")
    with_layout = tokenized.filter(~is_header).join(
        broadcast_if_small(layouts), "file_id", "left"
    )
    raw_fields = with_layout.withColumns(
        {name: unquote(F.get("fields", f"{name}_at")) for name in _FIELD_TYPES}
    )
    status = (
        F.when(F.col("field_count").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("field_count")), "bad_fields")
        .when(F.lit("").isin(*map(F.col, PRICE_KEY)), "missing_key")
        .when(
            ~F.col("wm_yr_wk").rlike(_WEEK_PATTERN)
            | ~F.col("sell_price").rlike(_PRICE_PATTERN),
            "bad_number",
        )
        .otherwise(STATUS_ACCEPTED)
    )
    values = [
        F.when(is_accepted(), F.col(name).try_cast(dtype)).alias(name)
        for name, dtype in _FIELD_TYPES.items()
    ]
    return raw_fields.withColumn("status", status).select(
        "file_id", "line_no", "status", *values, "line"
    )


def is_accepted() -> Column:
    return F.col("status") == STATUS_ACCEPTED


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count and the zero-based index of each required field for every file with a valid header."""
    header_names = headers.select(
        "file_id", F.transform("fields", unquote).alias("names")
    )
    field_indexes = {
        f"{name}_at": F.array_position("names", name).cast("int") - 1
        for name in _FIELD_TYPES
    }
    layouts = header_names.withColumns(
        {"field_count": F.array_size("names"), **field_indexes}
    ).drop("names")
    return layouts.filter(F.least(*field_indexes) >= 0)


def price_change_events(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the weeks whose price differs from the series' previous non-null price, regardless of gaps."""
    dated_prices = join_week_start(prices.dropna(subset="sell_price"), calendar)
    sorted_weeks = F.sort_array(
        F.collect_set(F.struct("week_start", "wm_yr_wk", "sell_price"))
    )
    series = dated_prices.groupBy(*SERIES_KEY).agg(sorted_weeks.alias("weeks"))
    exploded = series.select("*", F.posexplode("weeks").alias("index", "week"))
    previous_price = F.get("weeks", F.col("index") - 1)["sell_price"]
    price_pairs = exploded.select(
        *SERIES_KEY,
        "week.wm_yr_wk",
        "week.week_start",
        previous_price.alias("previous_price"),
        "week.sell_price",
    )
    change = F.col("sell_price") - F.col("previous_price")
    return price_pairs.filter(change != 0).withColumns(
        {
            "price_change": change,
            "change_pct": F.try_divide(100 * change, "previous_price"),
        }
    )


def join_asof_price(
    df: DataFrame, feed: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Add the series' latest non-null ``sell_price`` on or before each row's date, defaulting to 0.

    Dates in ``df`` must be between ``start_date`` and ``end_date``. Earlier prices are reduced to one per series
    before the shuffle. Prices are then unioned with ``df`` and forward-filled, which avoids a range join.
    """
    history = (
        filter_through_date(feed, end_date)
        .dropna(subset="sell_price")
        .withColumnRenamed("date", "priced_on")
    )
    prices = history.groupBy(
        *SERIES_KEY, F.greatest("priced_on", start_date).alias("date")
    ).agg(F.max_by("sell_price", "priced_on").alias("sell_price"))
    combined = df.withColumn("is_wanted", F.lit(True)).unionByName(
        prices, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("date", F.asc_nulls_first("is_wanted"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    price = zero_if_null(F.last("sell_price", ignorenulls=True).over(fill_window))
    return (
        combined.withColumn("sell_price", price).filter("is_wanted").drop("is_wanted")
    )
