"""cabcast: hourly and daily taxi-demand analytics on Spark DataFrames.

The package turns raw trip records into demand tables, enriches them with
weather and zone data, builds encoded, scaled and lagged features, trains and
backtests tree, boosting, linear, ARIMA-family and small neural models over
many series at once, and evaluates them.  Every operator takes and returns
Spark DataFrames; numerical model fitting runs inside Spark tasks.

Sub-packages:

* ``sources``   -- table readers with declared schemas, CSV ingest, stage storage
* ``functions`` -- column expressions (calendar keys, parsing, distances, p-values)
* ``operators`` -- DataFrame-in / DataFrame-out building blocks
* ``plans``     -- the end-to-end jobs built from the operators
* ``streaming`` -- the incremental hourly demand job
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on executors run
    them without having the package installed or on their path."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
