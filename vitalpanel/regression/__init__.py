"""Regression models that predict life expectancy from year, death rate, sex and race."""

import sys

from pyspark import cloudpickle

# Pickle the model-fitting functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
