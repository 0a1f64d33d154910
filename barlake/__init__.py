"""barlake: market time-series analytics on Spark DataFrames.

Price bars, ticks, broker payloads and fills become indicators, signals,
orders, ledgers, risk reports and portfolio weights for any number of
symbols, portfolios and parameter sets at once.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_by_value() -> None:
    """Send this package's functions to Python workers inside the task
    closures, so executors need no separate install of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
