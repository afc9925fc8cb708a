"""Release memory in reused Python workers so that usage does not accumulate across consecutive operators."""

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

import pyarrow as pa

_compiled_cache: dict[Callable, tuple[tuple, Any]] = {}
_used_by_task: set[Callable] = set()


def kept_while_used(build: Callable) -> Callable:
    """Cache the latest result of ``build`` across tasks, evicting it when a task finishes without using it."""

    @wraps(build)
    def wrapper(*args):
        _used_by_task.add(build)
        if build not in _compiled_cache or _compiled_cache[build][0] != args:
            _compiled_cache[build] = args, build(*args)
        return _compiled_cache[build][1]

    return wrapper


@contextmanager
def task_memory() -> Iterator[None]:
    """On exit, evict cache entries that this task did not use and release freed memory to the OS."""
    _used_by_task.clear()
    try:
        yield
    finally:
        if unused := _compiled_cache.keys() - _used_by_task:
            for build in unused:
                del _compiled_cache[build]
            gc.collect()
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(ctypes.c_size_t(0))
