import random
from decimal import Decimal

from shelfcast.operators.transfers import allocate_transfers
from tests.builders import table, collect_sorted_tuples

SERIES_SCHEMA = "item_id string, store_id string, need double, offer double"


def reference_allocate_transfers(item, rows):
    """Allocate transfers greedily, largest shortfall first, using exact decimal arithmetic."""
    needs = sorted(
        (-Decimal(str(need)), store)
        for item_id, store, need, _ in rows
        if item_id == item and need > 0
    )
    offers = sorted(
        [-Decimal(str(offer)), store]
        for item_id, store, _, offer in rows
        if item_id == item and offer > 0
    )
    for neg_shortfall, store in needs:
        leg = 1
        while neg_shortfall and offers:
            neg_quantity = max(neg_shortfall, offers[0][0])
            yield item, store, leg, "transfer", offers[0][1], float(-neg_quantity)
            neg_shortfall, offers[0][0], leg = (
                neg_shortfall - neg_quantity,
                offers[0][0] - neg_quantity,
                leg + 1,
            )
            offers = [offer for offer in offers if offer[0]]
        if neg_shortfall:
            yield item, store, leg, "purchase", None, float(-neg_shortfall)


def test_running_total_allocation_matches_greedy_reference(spark):
    """Cover frequent ties and sums such as 0.1 + 0.2, which equals 0.3 only in exact arithmetic."""
    rng = random.Random(1)
    stores = ["A", "B", "a", "a ", "é", "\U0001f95b", "～"]
    amounts = [0, 0.1, 0.2, 0.3, 0.3, 1, 2.0001]
    balances = [
        (f"I{item}", store, rng.choice(amounts) * rng.choice([-1, 1]))
        for item in range(150)
        for store in rng.sample(stores, rng.randint(1, 7))
    ]
    rows = [
        (item, store, max(-balance, 0), balance) for item, store, balance in balances
    ]
    expected = [
        leg
        for item in {row[0] for row in rows}
        for leg in reference_allocate_transfers(item, rows)
    ]
    assert collect_sorted_tuples(
        allocate_transfers(table(spark, rows, SERIES_SCHEMA))
    ) == sorted(expected)


def test_allocation_ignores_nulls_and_amounts_that_round_to_zero(spark):
    rows = [
        ("I", "needy", 2, None),
        ("I", "crumb", 0.00004, 0),
        ("I", "dust", 0, 0.00004),
        ("I", "giver", None, 0.5),
    ]
    assert collect_sorted_tuples(
        allocate_transfers(table(spark, rows, SERIES_SCHEMA))
    ) == [
        ("I", "needy", 1, "transfer", "giver", 0.5),
        ("I", "needy", 2, "purchase", None, 1.5),
    ]


def test_allocation_uses_one_shuffle_and_no_joins(spark, capsys):
    allocate_transfers(
        table(spark, [("I", "A", 1, 0), ("I", "B", 0, 1)], SERIES_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
