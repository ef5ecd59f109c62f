"""What a worker process keeps from task to task.

Spark reuses its Python workers. A model or dictionary that is costly to build is kept for the
tasks that follow, but only the one used last, so that a job of many steps needs no more memory
than its largest step.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[tuple, object] = {}


def kept(make: Callable[..., T], *arguments: Hashable) -> T:
    """``make(*arguments)``, or what the last call returned if that was the same one."""
    key = (make, *arguments)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*arguments)
    return _kept[key]
