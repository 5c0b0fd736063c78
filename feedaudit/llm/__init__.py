"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. See README.md in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
