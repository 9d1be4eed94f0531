"""Map DNA reads and contigs to large, sharded sequence databases with Spark.

The index is stored as a table of seeds. Seed lookup is a join, and chaining is a pass over sorted groups.
Start with `strandline.plans.mapping`; `strandline.queries` provides ready-made jobs over a data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
