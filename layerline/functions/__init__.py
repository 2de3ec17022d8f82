"""Column expressions shared by the operators."""

from __future__ import annotations

import functools
import weakref

from pyspark import SparkContext


def built_once(fn):
    """Cache a function that builds unresolved Column expressions, per active SparkContext.

    Building a wide projection costs one JVM call per function node;
    unresolved expressions can be reused by any DataFrame of the same
    context, so they are built once per context and argument tuple.
    """
    caches: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

    @functools.wraps(fn)
    def wrapper(*args):
        cache = caches.setdefault(SparkContext._active_spark_context, {})
        if args not in cache:
            cache[args] = fn(*args)
        return cache[args]

    return wrapper
