"""Discovery of named queries and parsing of their settings from strings."""

from __future__ import annotations

import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tickerloom.plans import (
    clusters,
    filings,
    forecasts,
    indices,
    markets,
    prices,
    risk,
    runs,
    trends,
    universes,
    volatility,
)

TOPIC_MODULES = (
    prices,
    risk,
    trends,
    universes,
    markets,
    clusters,
    volatility,
    forecasts,
    indices,
    filings,
    runs,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_setting_types(query: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the type of each keyword-only setting, expanding dataclass arguments into their fields."""
    type_hints = get_type_hints(query)
    setting_types = {}
    for name, default in (query.__kwdefaults__ or {}).items():
        setting_types |= (
            get_type_hints(type(default))
            if dataclasses.is_dataclass(default)
            else {name: type_hints[name]}
        )
    return setting_types


def parse_query_arguments(
    query: Callable[..., DataFrame], raw_settings: Mapping[str, str]
) -> dict[str, Any]:
    """Parse string settings into keyword arguments. Lists are comma-separated and dates use ISO format."""
    types = get_setting_types(query)
    if unknown := sorted(raw_settings.keys() - types.keys()):
        raise ValueError(
            f"{query.__name__} has no setting {', '.join(unknown)}; it has {', '.join(types) or 'none'}"
        )
    arguments = {
        name: _parse_setting(text, types[name]) for name, text in raw_settings.items()
    }
    for name, default in (query.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            overrides = {
                field: arguments.pop(field)
                for field in vars(default)
                if field in arguments
            }
            arguments[name] = dataclasses.replace(default, **overrides)
    return arguments


def _parse_setting(text: str, target_type: Any) -> Any:
    if isinstance(target_type, UnionType):
        return _parse_setting(text, get_args(target_type)[0]) if text else None
    if get_origin(target_type) is Sequence:
        return [
            _parse_setting(part, get_args(target_type)[0])
            for part in text.split(",")
            if part
        ]
    if target_type is bool:
        return bool(["false", "true"].index(text.lower()))
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )
