"""Validation for settings restricted to a fixed set of options."""

from collections.abc import Collection


def require_choice(setting: str, value: object, options: Collection[str]) -> None:
    """Raise a ``ValueError`` listing the valid options if ``value`` is not one of them."""
    if value not in options:
        raise ValueError(f"unknown {setting} {value!r}; choose from {list(options)}")
