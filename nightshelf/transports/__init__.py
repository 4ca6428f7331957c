"""Transports that send payloads to a PIM. This is the only Python code a sync runs on executors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
