"""Analytics for a movie-rating site on Apache Spark.

Operators are functions from DataFrames to DataFrames. ``sources`` reads and writes storage,
``plans`` composes both into end-to-end jobs, and ``queries`` runs any of them on a directory of tables.
"""

import sys

from pyspark import cloudpickle

from reelvotes.session import build_session
from reelvotes.sources.dataset import Dataset

__all__ = ["Dataset", "build_session"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
