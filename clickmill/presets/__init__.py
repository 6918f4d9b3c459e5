"""Preset configurations and feature specs for display-ad and search-ad logs."""

from clickmill.config import PRESET_FOLDER, JobConfig, load_config
from clickmill.spec import FeatureSpec

DISPLAY_ADS_SPEC = FeatureSpec.from_json(PRESET_FOLDER / "display_roles.json")


def preset(name: str, **overrides) -> JobConfig:
    """Load the ``<name>.toml`` preset and apply the given overrides."""
    return load_config(PRESET_FOLDER / f"{name}.toml", **overrides)
