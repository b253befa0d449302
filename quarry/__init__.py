"""quarry: order, search, click and keyed-store analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions (``operators``),
column expressions (``functions``), readers and writers (``sources``),
streaming jobs (``streaming``) and ready-made jobs that read a folder of
tables and return a result (``plans``).
"""

import sys

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    # The few functions that run in Python workers (the running-count state
    # function, the serving-store sender) are sent with their code, so
    # executors do not need the package installed.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
