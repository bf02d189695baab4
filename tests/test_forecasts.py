from pyspark.sql import functions as F
from pytest import approx

from shelfcast.operators import accuracy, baselines, forecasts
from shelfcast.operators.daily import TimeSplit
from shelfcast.settings import ForecastSettings
from tests.builders import column, day, forecast, sales, collect_sorted_tuples

INCREASING_UNITS = list(range(1, 85))


def build_validation_forecasts(history_df, settings=ForecastSettings()):
    split = TimeSplit.of(history_df, settings)
    return baselines.forecast_validation_period(
        split.train(history_df), split, settings
    )


def collect_predictions(forecasts_df, model_name):
    return column(
        forecasts.filter_by_model(forecasts_df, model_name),
        "predicted_units",
        "forecast_date",
    )


def test_baselines_match_expected_values(spark):
    history_df = sales(spark, A=INCREASING_UNITS)
    forecasts_df = build_validation_forecasts(history_df)
    assert collect_predictions(forecasts_df, "moving_average") == [14.5] * 28
    assert (
        collect_predictions(forecasts_df, "seasonal_naive")
        == [11.5 + weekday for weekday in range(7)] * 4
    )
    assert collect_sorted_tuples(
        forecasts_df.agg(F.min("forecast_date"), F.max("train_cutoff"))
    ) == [(day(29), day(28))]
    assert collect_sorted_tuples(
        accuracy.compute_accuracy_by_model(
            forecasts.join_actuals(forecasts_df, history_df)
        ),
        "bias",
    ) == [(-28,), (-28,)]


def test_missing_weekday_falls_back_to_training_mean(spark):
    forecasts_df = build_validation_forecasts(
        sales(spark, A={n: n for n in INCREASING_UNITS if n % 7 != 1})
    )
    assert collect_predictions(forecasts_df, "seasonal_naive")[:2] == [15, 12.5]


def test_baselines_use_configured_window_lengths(spark):
    settings = ForecastSettings(
        horizon_days=4, validation_days=2, average_days=3, profile_weeks=1
    )
    forecasts_df = build_validation_forecasts(
        sales(spark, A=INCREASING_UNITS), settings
    )
    assert collect_predictions(forecasts_df, "moving_average") == [77, 77]
    assert collect_predictions(forecasts_df, "seasonal_naive") == [72, 73]


def test_lookback_window_ends_on_last_training_date(spark):
    forecasts_df = build_validation_forecasts(
        sales(spark, A={-30: 9, -20: 2, -1: 4, 84: 0})
    )
    assert collect_sorted_tuples(
        forecasts.filter_by_model(forecasts_df, "moving_average")
    )[0][2:] == (day(29), 3, "moving_average", day(-1))


def test_accuracy_metrics_match_expected_values(spark):
    def compute_metrics(actuals):
        joined_df = forecasts.join_actuals(
            forecast(spark, A=[1, 2, 3, 4]), sales(spark, A=actuals)
        )
        return collect_sorted_tuples(accuracy.compute_accuracy_by_model(joined_df))

    assert compute_metrics([0, 2, 5, 3]) == [("gbt", 1.2247, 1.0, 24.44, 0.0, 4)]
    assert compute_metrics([0, 0]) == [("gbt", approx(1.5811), 1.5, None, 1.5, 2)]
    assert compute_metrics({9: 1}) == []


def test_selects_one_preferred_model_for_all_series(spark):
    forecasts_df = forecasts.union_forecasts(
        [forecast(spark, "moving_average", A=[1], B=[1]), forecast(spark, A=[2])]
    )
    assert collect_sorted_tuples(
        forecasts.select_forecast(forecasts_df, ["gbt", "moving_average"]), "item_id"
    ) == [("A",)]
    assert (
        forecasts.get_preferred_model(forecasts_df, ["planner", "moving_average"])
        == "moving_average"
    )
    assert forecasts.select_forecast(forecasts_df, ["planner"]).count() == 0


def test_champion_selection_uses_shared_dates_and_breaks_ties_by_name(spark):
    forecasts_df = forecasts.union_forecasts(
        [forecast(spark, "b", A=[2, 1]), forecast(spark, "a", A=[0, 1, 50])]
    )
    champion_df = accuracy.select_champion_per_series(
        forecasts.join_actuals(forecasts_df, sales(spark, A=[1, 1, 1]))
    )
    assert collect_sorted_tuples(champion_df, "model_name", "n_obs", "n_models") == [
        ("a", 2, 2)
    ]
