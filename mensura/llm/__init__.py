"""Operators for preparing language-model training text.

Python steps run on executors that may not have this package installed, so
its functions are shipped to them by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
