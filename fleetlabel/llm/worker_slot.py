"""One large object per Python worker.

Spark reuses its Python workers, so what a task leaves in memory stays there through all later jobs.
Models and vocabularies are kept for the next task of the same job, but only the last one used, and
only until a task that needs much memory for something else lets go of it.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: tuple[Hashable, Any] | None = None


def hold(name: Hashable, make: Callable[[], Any]) -> Any:
    """The object called ``name``: the one held, or a new one in its place."""
    global _held
    if _held is None or _held[0] != name:
        _held = None  # freed before its successor is made
        _held = (name, make())
    return _held[1]


def let_go() -> None:
    """Free what is held."""
    global _held
    _held = None
