"""rentgauge: score, profile and rank rental listings with Spark.

The package is a set of lazy ``DataFrame -> DataFrame`` steps (``operators``,
``functions``), end-to-end jobs that read listing tables and compose those
steps (``plans``), table readers and writers (``sources``) and Structured
Streaming jobs over the stream of published score records (``streaming``).
"""

import sys

from pyspark import cloudpickle

from rentgauge.config import DEFAULT_ZIPS

# The few steps that run Python on executors (Arrow-batched pandas functions)
# are shipped with their task by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_ZIPS"]
