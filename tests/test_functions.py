import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import split_fields, unquote
from shelfcast.functions.dates import week_start
from shelfcast.functions.numeric import floor_at_zero, round_half_even
from tests.builders import day, day_literal, table


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_round_half_even_ignores_floating_point_noise(spark):
    values = [5.25, 5.25 + 1e-12, 5.35 - 1e-12, 15.75, 5.2501, -0.25]
    assert evaluate_columns(
        spark, *[round_half_even(F.lit(value), 1) for value in values]
    ) == [5.2, 5.2, 5.4, 15.8, 5.3, -0.2]


def test_round_half_even_does_not_return_negative_zero(spark):
    assert (
        math.copysign(1, *evaluate_columns(spark, round_half_even(F.lit(-0.00001), 2)))
        == 1
    )


def test_floor_at_zero_preserves_null(spark):
    values = [F.lit(value).cast("double") for value in (-1, 2, None)]
    assert evaluate_columns(spark, *map(floor_at_zero, values)) == [0, 2, None]


def test_weeks_start_on_saturday(spark):
    assert evaluate_columns(
        spark, *[week_start(day_literal(n)) for n in (5, 6, 7, 12)]
    ) == [day(-1), day(6), day(6), day(6)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"a\\é\n', max_size=6), min_size=1, max_size=5),
        min_size=10,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = table(
        spark, list(enumerate(map(to_csv_line, records))), "n int, line string"
    )
    fields_df = lines_df.orderBy("n").select(
        F.transform(split_fields(F.col("line")), unquote)
    )
    assert [row[0] for row in fields_df.collect()] == records


def test_split_fields_handles_very_long_lines(spark):
    line = F.concat(
        F.lit('"'),
        F.repeat(F.lit('a""'), 100_000),
        F.lit('"'),
        F.repeat(F.lit(',"b"'), 50_000),
    )
    assert evaluate_columns(spark, F.size(split_fields(line))) == [50_001]
