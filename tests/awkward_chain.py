"""Generate a small retail dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed CSV lines.
"""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast import schemas
from tests.builders import POLICY_SCHEMA, PRICES_SCHEMA, make_arrow_table

FIRST_DAY = 1690
LAST_HISTORY_DAY = 1913
LAST_FEED_DAY = 1920
LAST_HOLDOUT_DAY = 1930

# The last two items sort in opposite orders by code point and by UTF-16 code unit.
ITEMS = [
    "A",
    "a",
    "A ",
    " A",
    "A10",
    "A2",
    '12", boxed',
    "NULL",
    "#1\\",
    "é",
    "～",
    "\U0001f95b",
]
STORES = ["NR_1", "NR_10", "NR_2", "nr_1 "]
CATEGORIES = ["PANTRY", "PANTRY", "GARDEN", "unknown", None]

# Gaps cover a single day, a full forecast block, and the second-to-last day of each of the last four history weeks.
MISSING_CALENDAR_DAYS = {1700, *range(1716, 1748), 1891, 1898, 1905, 1912, 1915}

PRICE_FILES = {
    1: [
        "store_id,item_id,wm_yr_wk,sell_price",
        "NR_1,A,7,1.50",
        "NR_1,A,7,1.75",
        "NR_1,A ,007,2",
        'NR_1,"12"", boxed",8,3.25',
        '"NR_1","a","9",""',
        "",
        "NR_1,A,7",
        "NR_1,A,7,1,1",
        'NR_1,"A,7,1',
        'NR_1,"A"x,7,1',
        'NR_1,A"x,7,1',
        ",A,7,1",
        'NR_1,"",7,1',
        "NR_1,A,,x",
        "NR_1,A, 7,1",
        "NR_1,A,1234567890123456789,1",
        "NR_1,A,٧,1",
        "NR_1,A,7,1.",
        "NR_1,A,7,.5",
        "NR_1,A,7,-1",
        "NR_1,A,7,1e3",
        "NR_1,A,7,1\n",
    ],
    2: [
        '"sell_price",remark,wm_yr_wk,item_id,store_id,sell_price',
        ',"x, ""y""",7,A,NR_1,9',
        "4.5,,8,new,NR_2,9",
    ],
    3: ["store_id,item_id,wm_yr_wk,Price", "NR_1,A,7,1"],
    4: ['store_id,item_id,wm_yr_wk,sell_price,"remark', "NR_1,A,7,1,x"],
    5: [None, "NR_1,A,7,1"],
    6: ["store_id,item_id,wm_yr_wk,sell_price", "store_id,item_id,wm_yr_wk,sell_price"],
}


def day_to_date(day_number: int) -> datetime.date:
    return datetime.date(2024, 5, 26) + datetime.timedelta(
        days=day_number - LAST_HISTORY_DAY
    )


def day_to_week_id(day_number: int) -> int:
    """Map a day number to a week ID. The IDs are deliberately not in chronological order."""
    return (day_number - 1) // 7 * 37 % 101


def write(output_dir: Path) -> None:
    rng = random.Random(7)
    series = [
        (item, store)
        for item in ITEMS
        for store in STORES
        if store == "NR_1" or rng.random() < 0.4
    ]
    history = _make_wide_rows(rng, series[:-3], LAST_HISTORY_DAY)
    tables = {
        "retail_calendar": _make_calendar(rng),
        "unit_history": _make_wide_table(history + history[:2], LAST_HISTORY_DAY),
        "unit_holdout": _make_wide_table(
            _make_holdout_rows(rng, history[2:], series[-3:]), LAST_HOLDOUT_DAY
        ),
        "sell_prices": _make_prices(rng, series[1:]),
        "price_lines": _make_price_lines(),
        "daily_units": _make_sales_feed(rng, series[:-1]),
        "late_actuals": _make_corrections(rng, series),
        "issued_forecasts": _make_forecasts(rng, series),
        "stock_policies": _make_policies(rng, series[2:]),
        "stock_days": _make_stock_days(rng, series[:-2]),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def _random_units(rng, demand_level):
    return (
        rng.choice([None, -1, 0, 0])
        if rng.random() < 0.2
        else round(demand_level * rng.random() * 2)
    )


def _make_calendar(rng):
    event_types = [None] * 8 + [
        "Cultural",
        "National",
        "Religious",
        "Sporting",
        "national",
        "Sporting ",
    ]
    event_names = [None] * 6 + ['The "big", day', " padded ", "two\nlines"]
    rows = [
        (
            f"d_{n}",
            day_to_date(n),
            day_to_week_id(n),
            *map(
                rng.choice,
                (
                    event_names,
                    event_types,
                    event_names,
                    event_types,
                    *[(0, 1, None)] * 3,
                ),
            ),
        )
        for n in range(FIRST_DAY, 1960)
        if n not in MISSING_CALENDAR_DAYS
    ]
    event_fields = "event_name_1 string, event_type_1 string, event_name_2 string, event_type_2 string"
    return make_arrow_table(
        rows,
        f"d string, date date, wm_yr_wk bigint, {event_fields}, snap_nr int, snap_sv int, snap_ek int",
    )


def _make_wide_rows(rng, series, last_day):
    rows = []
    for index, (item, store) in enumerate(series):
        category, demand_level = CATEGORIES[index % 5], (0, -1, 1, 4, 30, 2)[index % 6]
        ids = (
            f"{item}_{store}",
            item,
            category and f"{category}_1",
            category,
            store,
            (store[:2], None)[index == 3],
        )
        rows.append(
            (
                *ids,
                *[
                    _random_units(rng, demand_level)
                    for _ in range(FIRST_DAY, last_day + 1)
                ],
            )
        )
    return rows


def _make_holdout_rows(rng, history, new_series):
    def maybe_restate(units):
        return rng.choice([None, 0, 99]) if rng.random() < 0.02 else units

    new_days = range(LAST_HOLDOUT_DAY - LAST_HISTORY_DAY)
    rows = [
        (
            *row[:6],
            *map(maybe_restate, row[6:]),
            *[_random_units(rng, 3) for _ in new_days],
        )
        for row in history
    ]
    return rows + rows[:1] + _make_wide_rows(rng, new_series, LAST_HOLDOUT_DAY)


def _make_wide_table(rows, last_day):
    id_fields = [f"{name} string" for name in schemas.WIDE_ID_COLUMNS]
    return make_arrow_table(
        rows,
        ", ".join(
            [*id_fields, *[f"d_{n} int" for n in range(FIRST_DAY, last_day + 1)]]
        ),
    )


def _make_prices(rng, series):
    rows = [
        (
            store,
            item,
            week,
            2.5 if item == "a" else rng.choice([None, 0.0, 1.99, 1.99, 2.49, 3.1]),
        )
        for item, store in series
        for week in range(105)
        if rng.random() < 0.8
    ]
    return make_arrow_table(_add_duplicates(rng, rows), PRICES_SCHEMA)


def _make_price_lines():
    rows = [
        (file_id, line_no, line)
        for file_id, lines in PRICE_FILES.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    return make_arrow_table(rows, "file_id bigint, line_no bigint, line string")


def _make_sales_feed(rng, series):
    end = LAST_FEED_DAY + 1
    day_ranges = [
        range(1520, end),
        range(1760, 1830),
        range(1900, end),
        range(1860, 1861),
        range(1700, end, 7),
    ]
    rows = []
    for index, (item, store) in enumerate(series):
        demand_level = (3, 1, 0, -1, 25, 6, 2)[index % 7]
        for n in day_ranges[index] if index < len(day_ranges) else range(1740, end):
            if index % 2 == 0 and rng.random() < 0.15:
                continue
            category = CATEGORIES[(index + (n > 1905)) % 5]
            price = (
                None
                if index == 6
                else (
                    0.0
                    if index == 7
                    else rng.choice([None, 0.0, 1.8, 2.0, 2.0, 2.0, 2.2])
                )
            )
            reported_at = datetime.datetime.combine(
                day_to_date(n + rng.choice([1] * 9 + [7, 8, 30])), datetime.time(23, 59)
            )
            hierarchy = (
                None if index == 9 else store[:2],
                category,
                category and f"{category}_1",
            )
            rows.append(
                (
                    item,
                    store,
                    *hierarchy,
                    day_to_date(n),
                    _random_units(rng, demand_level),
                    price,
                    reported_at,
                )
            )
    return make_arrow_table(
        _add_duplicates(rng, rows), f"{schemas.DAILY_SALES}, reported_at timestamp_ntz"
    )


def _make_corrections(rng, series):
    keys = [
        (*rng.choice(series), day_to_date(rng.randint(1730, 1925))) for _ in range(40)
    ]
    rows = [
        (
            actual_id,
            *rng.choice(keys),
            _random_units(rng, 9),
            datetime.datetime(2024, 6, rng.randint(3, 5)),
            "a\nb",
        )
        for actual_id in rng.sample(range(1000), 120)
    ]
    return make_arrow_table(
        _add_duplicates(rng, rows), f"{schemas.CORRECTION}, reason string"
    )


def _make_forecasts(rng, series):
    rows = [
        (
            item,
            store,
            day_to_date(n),
            rng.choice([0.0, 0.75, 2.0, 6 * rng.random()]),
            model,
            day_to_date(cutoff),
        )
        for model, cutoff in (
            ("gbt", 1899),
            ("moving_average", 1899),
            ("planner", 1895),
        )
        for item, store in rng.sample(series, len(series) - 3)
        for n in range(1900, 1928)
        if n != 1910 and rng.random() < 0.9
    ]
    return make_arrow_table(rows, schemas.FORECAST)


def _make_policies(rng, series):
    policy_params = [
        (0, 0, 0, 0),
        (2, 3, 20, 5),
        (1.5, 2.5, 10, 30),
        (0.5, 1, 4, 0),
        (4, 6, 8, 9.5),
    ]
    rows = [
        (*key, *policy_params[index % 5], rng.choice([None, None, 0.0, 100.0]))
        for index, key in enumerate(series)
    ]
    return make_arrow_table(rows, POLICY_SCHEMA)


def _make_stock_days(rng, series):
    rows = []
    for index, key in enumerate(series):
        for n in range(1860, 1900 - index % 3 * 4):
            opening = rng.choice([0.0, 0.0, 2.0, 3.25, 70.0])
            demand = rng.choice([0.0, 2.0, 4.5])
            closing = max(opening - demand, 0) + rng.choice([0] * 8 + [0.01, 1])
            if rng.random() < 0.9:
                rows.append(
                    (
                        *key,
                        day_to_date(n),
                        opening,
                        demand,
                        rng.choice([0] * 12 + [12.5, -1]),
                        closing,
                    )
                )
    return make_arrow_table(rows, schemas.STOCK_DAY)
