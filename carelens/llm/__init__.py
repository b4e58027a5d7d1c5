"""Operators that prepare text corpora for training language models.

Their Python functions travel with the tasks, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
