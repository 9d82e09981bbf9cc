"""bidscope: procurement ETL and bid-pattern screening on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or a SparkSession plus
paths) so the optimizer sees one declarative plan per job. Results are screening
indicators for manual review, never findings of wrongdoing.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors that run
    # the pandas UDFs need no separate install of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
