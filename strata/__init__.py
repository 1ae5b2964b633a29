"""Layered analytics on Spark: landed raw feeds → audited bronze → silver → gold.

The few functions that run in Python on executors (archive unpacking, Unicode
folding) are pickled by value, so executors need not have this package
installed; the code travels with the task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
