import datetime
import random

from shelfcast import schemas
from shelfcast.operators.features import add_demand_features, drop_warmup_rows
from shelfcast.operators.upserts import upsert
from tests.builders import column, day, sales, table, collect_sorted_tuples


def test_upsert_replaces_the_whole_row(spark):
    target_df = table(
        spark,
        [("A", "S", day(n), n, "C") for n in (1, 2)],
        f"{schemas.DAILY_UNITS}, cat_id string",
    )
    merged_df = upsert(target_df, sales(spark, A={2: 20, 3: 30}))
    assert collect_sorted_tuples(merged_df, "units_sold", "cat_id") == [
        (1, "C"),
        (20, None),
        (30, None),
    ]
