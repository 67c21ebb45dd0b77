"""Preprocess text corpora for language model training.

Every operator is a DataFrame transformation. Unless its docstring says otherwise, null text is treated as
empty, duplicate rows are processed independently, and empty input produces empty output. Other columns are
passed through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
