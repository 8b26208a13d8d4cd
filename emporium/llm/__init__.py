"""Operators that prepare text for training language models.

Their functions travel to the executors with the tasks that call them, so the
library has to be installed where the session runs and nowhere else.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
