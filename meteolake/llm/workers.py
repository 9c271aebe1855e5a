"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The worker's object of this name, made if it has another one or none.

    A worker keeps a single object: when the next operator starts, the models
    and caches of the last one are freed.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
