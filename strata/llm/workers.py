"""Python workers, which Spark reuses from task to task."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Give memory that the last task has freed back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a partition's batches, after which its worker keeps no memory for it."""
    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run
