"""vigil: Spark-native data and model jobs for payment fraud and customer churn.

The library cleanses raw transaction and customer tables with an audit of what
each rule removed, profiles them, builds features, trains and tunes Spark ML
models, validates them with bootstrap metrics and significance tests, explains
them with exact Shapley values, and scores and monitors records in batch or as
a stream.  Every operator takes and returns DataFrames so that Catalyst plans
the work and only statistics or model parameters reach the Spark driver.
"""

__version__ = "0.1.0"

# Functions of this package used inside UDFs travel to the executors with the
# UDF itself, so workers need no installed copy of the package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
