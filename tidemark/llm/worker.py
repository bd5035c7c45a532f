"""Values that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def kept(name: str, version: str, make: Callable[[], T]) -> T:
    """What ``make`` returned when this process first asked for this version of ``name``; older versions are let go.

    Functions reach the workers by value, with new module variables for every task, so the values are held in a
    module of their own.
    """
    held = sys.modules.setdefault("tidemark_kept", ModuleType("tidemark_kept")).__dict__
    if name not in held or held[name][0] != version:
        held[name] = (version, make())
    return held[name][1]
