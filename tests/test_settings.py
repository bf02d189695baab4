import inspect
from pathlib import Path

import pytest

from shelfcast.errors import SettingsError
from shelfcast.queries.catalog import get_all_queries
from shelfcast.settings import Settings, load_settings


def load(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    return load_settings(str(tmp_path / "settings.toml"))


def test_example_file_matches_defaults():
    assert (
        load_settings(str(Path(__file__).parents[1] / "config" / "settings.toml"))
        == Settings()
    )


def test_empty_file_matches_default_model_settings_of_every_query(tmp_path):
    settings = load(tmp_path, "")
    for query in get_all_queries().values():
        if parameter := inspect.signature(query).parameters.get("settings"):
            assert (parameter.default.model, parameter.default.quick_fit) == (
                settings.model,
                settings.quick_fit,
            )


def test_quick_model_inherits_model_settings_except_trees_and_learning_rate(tmp_path):
    quick_fit = load(
        tmp_path,
        "[model]\nmax_depth = 3\n[quick_model]\ntrees = 7\nlearning_rate = 0.5",
    ).quick_fit
    assert (quick_fit.trees, quick_fit.learning_rate, quick_fit.max_depth) == (
        7,
        0.5,
        3,
    )


def test_overrides_only_specified_keys(tmp_path):
    settings = load(
        tmp_path, "[features]\nlags = [1, 70]\n[policy]\ninitial_inventory = 0"
    )
    assert (settings.features.lags, settings.features.windows) == ((1, 70), (7, 28, 56))
    assert (settings.features.warmup_rows, settings.features.reach) == (70, 70)
    assert settings.policy.initial_inventory == 0


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[policy]\nlead_time_days = 0", "lead_time_days must be at least 1"),
        ("[policy]\nlead_time = 7", "unknown setting policy.lead_time"),
        ("[policy]\nlead_time_days = 1.5", "wrong type"),
        ("[policy]\nlead_time_days = true", "wrong type"),
        ("[features]\nlags = ['1']", "wrong type"),
        ("[features]\nlags = [0]", "at least 1"),
        ("[features]\nwindows = [7, 7]", "distinct"),
        ("[model]\nrow_sample = 0", "above 0"),
        ("[polcy]", "unknown section"),
        ("[policy", "cannot read"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, message):
    with pytest.raises(SettingsError, match=message):
        load(tmp_path, text)
