"""Sales ETL, corpus annotation and review sentiment as PySpark jobs.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` the incremental jobs, and ``plans`` the end-to-end jobs and
the named queries over a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
