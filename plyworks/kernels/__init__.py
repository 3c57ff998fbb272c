"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

They cover the two things that column expressions cannot express: move legality and the evaluator's
matrix operations. They are pickled by value along with the UDFs that call them, so executors need
NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
