"""Ship the code that runs inside Python tasks along with the tasks.

Functions that Spark runs in Python workers (the page tokenizer, the
ranking of unrated movies) are pickled by value, so executors
need only PySpark and its usual dependencies, not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
