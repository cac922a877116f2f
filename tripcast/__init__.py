"""tripcast: destination prediction for a travel site's users, written for Spark.

The library turns sign-up tables and a web-activity log into cleaned attributes,
date features, per-user session aggregates, encoded feature rows, fitted
classifiers and ranked top-k destination lists.  Every step is a DataFrame
transformation or a `pyspark.ml` estimator, so Catalyst plans the work and the
cluster runs it; only vocabularies, model parameters and histograms of bounded
size ever reach the Spark driver.

Subpackages:
    sources    - declared schemas, table readers, CSV reader/sink, typed loaders
    functions  - column expressions (age repair, date parsing, sentinels)
    operators  - reusable DataFrame -> DataFrame operators
    models     - classifiers and clustering on Spark
    plans      - end-to-end jobs, each callable as (spark, tables_dir)
    streaming  - Structured Streaming versions of the session jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Spark ships the functions of mapInArrow and pandas UDFs to Python workers.
# Pickling this package's code by value lets those workers run it even where
# the package is not installed or not on their import path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
