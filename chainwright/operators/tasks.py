"""Serialization helpers for the library's few Python functions that run on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need this package installed.

    The function may use its own module and installed packages, but no other module of this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
