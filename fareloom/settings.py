"""Per-environment settings: source, table and model names, and training hyperparameters."""

from __future__ import annotations

import tomllib
import warnings
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from fareloom.models.boosting import BoostingSettings

DEVELOPMENT = "development.toml"
PRODUCTION = "production.toml"


@dataclass(frozen=True)
class Settings:
    """The keys of a settings file; `conf/development.toml` explains them."""

    trips: str
    scoring_requests: str
    warehouse: str
    feature_table: str
    prediction_log: str
    model_name: str
    training: BoostingSettings


def load_settings(config_dir: str | Path | None = None) -> Settings:
    """The development settings in `folder` (by default the packaged ones), or with a warning those for production."""
    root = Path(config_dir) if config_dir else resources.files("fareloom") / "conf"
    config_file = root / DEVELOPMENT
    if not config_file.is_file():
        config_file = root / PRODUCTION
        warnings.warn(
            f"there are no development settings in {root}; using those for production",
            stacklevel=2,
        )
    config = tomllib.loads(config_file.read_text())
    try:
        return Settings(
            **{**config, "training": BoostingSettings(**config.get("training", {}))}
        )
    except TypeError as exc:
        raise ValueError(
            f"{config_file} has an unknown or missing setting: {exc}"
        ) from exc
