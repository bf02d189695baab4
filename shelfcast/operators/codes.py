"""Label encoding of the id columns, since tree models require numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.ranking import add_row_number
from shelfcast.schemas import HIERARCHY_COLUMNS, ID_COLUMNS, SERIES_KEY
from shelfcast.sources.scratch import materialize

CODE_COLUMNS = [f"{name}_enc" for name in ID_COLUMNS]

# Code for null ids and ids missing from the dictionary.
UNKNOWN_CODE = -1


def select_distinct_series(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of series and hierarchy, materialized to avoid rescanning the sales."""
    return materialize(df.select(*ID_COLUMNS).distinct(), "series")


def build_id_dictionary(series: DataFrame) -> DataFrame:
    """Assign each ``id_value`` a ``code``: its zero-based index within its ``id_column``, in code-point order."""
    id_values = series.select(
        unpivot_columns(
            {name: F.col(name) for name in ID_COLUMNS}, "id_column", "id_value"
        )
    )
    numbered = add_row_number(
        id_values.dropna().distinct(), ["id_column"], "id_value", "code"
    )
    return materialize(numbered.withColumn("code", F.col("code") - 1), "dictionary")


def join_codes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str] = tuple(ID_COLUMNS)
) -> DataFrame:
    """Add a label-encoded ``<column>_enc`` for each column."""
    input_columns = df.columns
    for name in columns:
        entries = dictionary.filter(F.col("id_column") == name)
        codes = entries.select(
            F.col("id_value").alias(name), F.col("code").alias(f"{name}_enc")
        )
        df = df.join(broadcast_if_small(codes), name, "left")
    return df.select(
        *input_columns,
        *[
            F.coalesce(f"{name}_enc", F.lit(UNKNOWN_CODE)).alias(f"{name}_enc")
            for name in columns
        ],
    )


def encode_ids(sales: DataFrame, series: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add all five encoded id columns to the daily rows.

    Item and store cardinality grows with the data, so their codes are looked up once per series and joined on the
    series key, reusing the partitioning of the feature windows. The codes are materialized first: if they had
    more partitions than the feature rows, Spark would shuffle and sort all feature rows again to match.
    """
    series_codes = materialize(
        join_codes(series.select(*SERIES_KEY).distinct(), dictionary, SERIES_KEY),
        "series-codes",
    )
    return join_codes(
        sales.join(hint_sort_merge(series_codes), SERIES_KEY, "left"),
        dictionary,
        HIERARCHY_COLUMNS,
    )
