"""Memory of Python workers.

Spark keeps its Python workers for the next stage.  Memory that a task has
freed stays with its worker until the allocator hands it back, so over the
stages of a job an executor would hold the largest need of each.
"""

from __future__ import annotations

import ctypes

#: Only glibc has it; other allocators hand memory back by themselves.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Hands the memory that this process has freed back to the system."""
    if _trim is not None:
        _trim(0)
