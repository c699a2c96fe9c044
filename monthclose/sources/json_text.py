"""Order documents as plain Python values, for jobs that look at fields no schema names."""

from __future__ import annotations

import json
from typing import Any


class Number(str):
    """A JSON number as it is written, so that no digit is lost."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_object(text: str | None) -> dict[str, Any] | None:
    """The JSON object in ``text``; None unless the text is one complete object.

    A key that an object repeats has its last value.
    """
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def write_value(value: Any) -> str:
    """JSON text of a value that ``read_object`` returned, with every number as it was."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{write_value(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_value, value)) + "]"
    return json.dumps(value)
