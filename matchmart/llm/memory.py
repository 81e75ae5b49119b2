"""Keep the memory usage of Spark's Python workers close to what the current task needs.

Spark reuses workers across tasks. Arrow and NumPy have separate allocators that each retain freed
memory, and neither can reuse the other's. By default, a worker therefore holds the peak allocation
of both indefinitely, outside the heap that Spark manages.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def returning_memory() -> Iterator[None]:
    """Temporarily make Arrow share NumPy's allocator, releasing unused memory on entry and exit."""
    previous_pool = pa.default_memory_pool()
    _switch_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        _switch_memory_pool(previous_pool)


def _switch_memory_pool(pool: pa.MemoryPool) -> None:
    """Set the default memory pool and release unused memory from the old and new pools.

    Arrow only ever releases the default pool, so each is released while it is the default.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pool)
    pool.release_unused()
