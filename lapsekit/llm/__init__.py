"""Operators for preparing training text: each module holds one, with its own docstring.

Functions of this package travel to the executors with their tasks, so a
cluster needs the package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
