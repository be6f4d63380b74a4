"""Keeping the Python workers of a cluster small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from inspect import signature

import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the operating system.

    Spark keeps Python workers for later tasks, and an executor can have more
    of them than cores.  Without this each would hold on to the most that any
    task of its has used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(function: Callable) -> Callable:
    """Return memory after each call."""

    @wraps(function)
    def called(*args):
        try:
            return function(*args)
        finally:
            return_memory()

    called.__signature__ = signature(function)  # Spark counts the parameters
    return called
