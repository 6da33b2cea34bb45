"""Operators that prepare text and embeddings for training language models.

Every operator takes DataFrames and returns a DataFrame. Tables are read with
``<sf_dir>/<table>.parquet``; intermediate results go to the checkpoint folder
of the session. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Task code travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
