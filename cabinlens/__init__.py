"""cabinlens: find out what drives a yes/no outcome in large survey tables, on Spark.

The package cleans raw survey responses into versioned feature tables, profiles
them, scores and evaluates boosted-tree classifiers, trains and tunes them with
Spark ML, and explains them with Shapley values, partial dependence and
permutation importance.  Every result is a DataFrame.

Layout:
    presets      column roles, feature-table and model-version presets
    sources      table readers and the parameter, model and metrics stores
    functions    reusable column expressions and distributed ranking helpers
    operators    DataFrame -> DataFrame operators (cleaning, profiling, models)
    plans        jobs over a data folder: each reads the tables and runs a query
    streaming    Structured Streaming versions of the cleaning and counting jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors are sent with their code, so a cluster's Python workers
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
