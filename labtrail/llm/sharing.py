"""Broadcast a model of bounded size and cache it in each Python worker."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter for use in tasks that calls ``factory()`` once per worker process and caches the result.

    The result is stored in the worker's copy of a broadcast variable, so it is released with the job that uses it.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
