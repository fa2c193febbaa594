"""Python workers that hold little memory between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return memory that this process has freed, but its allocators keep, to the machine."""
    pa.default_memory_pool().release_unused()
    # Only glibc has this function, and only glibc needs it.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run):
    """``run``, a function for ``mapInArrow``, that gives memory back when its task ends.

    Workers stay for later tasks. What they keep until then is missing to the
    joins and sorts that their executor does meanwhile.
    """

    def tidied(batches):
        yield from run(batches)
        give_back()

    return tidied
