"""Release freed memory to the operating system.

Spark reuses Python workers across tasks. A worker's allocators retain the memory needed by its
largest batch, which would otherwise count against executor memory in all later stages.
"""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused pages from the Arrow memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
