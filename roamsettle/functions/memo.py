"""Reuse of large column expressions within a Spark session.

Building a big expression with higher-order functions costs one call into
the JVM per node. The contract-document expressions have thousands of nodes
and refer to columns by name only, so they are built once per session and
reused by every plan that needs them.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext

_built: dict = {}


def per_session(fn):
    """Memoise a column builder per active SparkContext and arguments."""
    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (fn.__module__, fn.__qualname__, id(sc), args)
        if key not in _built:
            _built[key] = fn(*args)
        return _built[key]
    return wrapper
