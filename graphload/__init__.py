"""graphload: turn a table of users and a table of their interactions into a
property graph with Spark, and analyse that graph.

Functions defined in this package that run inside tasks (pandas UDFs and
per-partition writers) are shipped to the executors by value, so the package
only has to be importable on the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["jobs"]
