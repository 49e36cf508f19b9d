"""Memory of the Python workers, which Spark uses again for later tasks of any kind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_KEPT: dict[str, Any] = {}


def keep(name: str, make: Callable[[], Any]) -> Any:
    """What earlier tasks of this worker kept under ``name``, or else a new one.

    A worker keeps one thing at a time: whatever it had under another name is dropped.
    """
    if name not in _KEPT:
        drop_kept()
        _KEPT[name] = make()
        give_back()  # reading a file can take far more than what comes of it
    return _KEPT[name]


def drop_kept() -> None:
    """Make room for work that has no use for what earlier tasks kept."""
    if _KEPT:
        _KEPT.clear()
        give_back()


def give_back() -> None:
    """Return freed memory to the system.  Otherwise a worker holds on to what its largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
