"""What a Python worker remembers from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object for `key`, made when first asked for; that of any other key is let go.

    Workers outlive a job. Without this, what operators remember would add up when they run one after the other.
    Ask once per task, as two operators may take turns in one worker.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
