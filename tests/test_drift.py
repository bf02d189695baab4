import math
import random
from bisect import bisect_left
from collections import Counter

import pytest
from pytest import approx

from shelfcast.operators.daily import TimeSplit
from shelfcast.operators.drift import RETRAIN_PSI_THRESHOLD, feature_drift
from tests.builders import day, table, collect_sorted_tuples

FEATURE_NAMES = ["constant", "mostly_zero", "noisy", "outgrown", "shifted", "steady"]
FEATURES_SCHEMA = ", ".join(
    ["date date", *[f"{name} double" for name in FEATURE_NAMES]]
)


def reference_psi(train, recent):
    train, recent = (
        [round(value or 0, 6) for value in values] for values in (train, recent)
    )
    bin_edges = sorted(
        {sorted(train)[math.ceil(k * len(train) / 10) - 1] for k in range(1, 10)}
    )

    def compute_bin_proportions(values):
        counts = Counter(bisect_left(bin_edges, value) for value in values)
        return [
            max(counts[bin_index] / len(values), 0.0001)
            for bin_index in range(len(bin_edges) + 1)
        ]

    psi = sum(
        (r - t) * math.log(r / t)
        for t, r in zip(
            compute_bin_proportions(train), compute_bin_proportions(recent), strict=True
        )
    )
    return len(train), len(recent), len(bin_edges) + 1, psi


@pytest.mark.usefixtures("many_tasks")
def test_psi_matches_reference(spark):
    """Use the first 94 of 150 days as the training period and the last 28 as the recent period."""
    rng = random.Random(4)

    def sample_features(is_recent):
        mostly_zero = rng.choice([0, -0.0, None, 0, 3])
        noisy = rng.choice([0.1 + 0.2, 0.3, -1])
        return 5, mostly_zero, noisy, 1 + is_recent, rng.gauss(is_recent), rng.gauss(0)

    rows = [
        (day(n), *sample_features(n > 122)) for n in range(1, 151) for _ in range(13)
    ]
    features_df = table(spark, rows, FEATURES_SCHEMA)
    actual = {
        name: metrics
        for name, *metrics in collect_sorted_tuples(
            feature_drift(features_df, FEATURE_NAMES, TimeSplit.of(features_df))
        )
    }
    for name, values in zip(FEATURE_NAMES, list(zip(*rows))[1:], strict=True):
        assert actual[name] == approx(
            reference_psi(values[: 94 * 13], values[122 * 13 :])
        )
    assert actual["constant"][2:] == [2, 0]
    assert [
        name for name in FEATURE_NAMES if actual[name][3] > RETRAIN_PSI_THRESHOLD
    ] == ["outgrown", "shifted"]


@pytest.mark.parametrize("days", [0, 56])
def test_drift_is_empty_without_training_rows(spark, days):
    features_df = table(
        spark,
        [(day(n), *[1] * len(FEATURE_NAMES)) for n in range(days)],
        FEATURES_SCHEMA,
    )
    assert (
        feature_drift(features_df, FEATURE_NAMES, TimeSplit.of(features_df)).count()
        == 0
    )
