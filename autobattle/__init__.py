"""Match analytics for an eight-player auto-battler, built on Spark DataFrames.

The package turns crawled match documents into typed boards, removes the
copies that recurring matches leave behind, computes per-unit placement
statistics and predicts where candidate boards will finish.  Every operator
is a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function, so jobs
compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.

Layout:

* ``functions``  column expressions (text normalisation, weights, formats)
* ``sources``    readers and writers of the landed tables and text files
* ``operators``  relational building blocks over DataFrames
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over arriving history lines
* ``learning``   fitted models over past boards
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped with the job, so that executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming", "learning"]
