"""Ship library code to Python workers together with a pandas UDF.

Executors may not have this package installed. Registering a module for
pickling by value makes functions defined in it travel with the UDF that
uses them, instead of being imported by name on the worker.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_udfs(module_name: str) -> None:
    """Pickle the functions of `module_name` by value in UDFs from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
