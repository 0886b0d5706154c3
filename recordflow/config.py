"""Shared validation helpers for configuration loaded from a dictionary or a JSON file."""

from collections.abc import Collection, Mapping
from typing import Any

Config = Mapping[str, Any]


class ConfigError(ValueError):
    """Raised for an invalid setting or user-supplied value, before a job writes any output."""


def required(config: Config, key: str) -> Any:
    """Return a required setting, raising ``ConfigError`` if it is missing or None."""
    if config.get(key) is None:
        raise ConfigError(f"Missing required setting '{key}'")
    return config[key]


def validate_choice(value: str, choices: Collection[str], setting_name: str) -> str:
    """Return ``value`` if it is in ``choices``, otherwise raise a ``ConfigError`` that mentions ``setting_name``."""
    if value not in choices:
        raise ConfigError(
            f"Unknown {setting_name} '{value}'; expected one of: {', '.join(choices)}"
        )
    return value
