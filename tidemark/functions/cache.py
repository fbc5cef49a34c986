"""Reusing built column expressions.

Building a column expression in Python makes one JVM call per node, and
the decoders build hundreds of nodes.  The expressions only name columns,
so they are built once per JVM gateway and reused by every job.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext

_BUILT: dict = {}


def built_once(builder):
    """Cache ``builder(*args)`` (hashable args) for the current JVM gateway."""
    @functools.wraps(builder)
    def wrapper(*args):
        key = (builder.__module__, builder.__qualname__, args, id(SparkContext._gateway))
        found = _BUILT.get(key)
        if found is None:
            found = _BUILT[key] = builder(*args)
        return found
    return wrapper
