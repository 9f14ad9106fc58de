"""Text and embedding operators for preparing language-model training data.

Each module holds one operator over DataFrames and the job
``(spark, input_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the executors by value, so that only the
# machine that starts a job needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
