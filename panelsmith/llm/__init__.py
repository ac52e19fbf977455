"""Operators for preparing language-model training data at corpus scale."""

import sys

from pyspark import cloudpickle

# Ship the operators' task code with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
