"""tabvec: film, people, question, vector, web-page and chat jobs as Spark DataFrame plans.

Layout:

- ``sources``: table readers with fixed schemas, CSV / Parquet / JSON-lines readers and sinks.
- ``functions``: column expressions (lenient integers, title years, array arithmetic, JSON paths).
- ``operators``: DataFrame -> DataFrame building blocks (blocked nearest-neighbour search,
  clustering index, model runners, HTML to text, recursive chunking, conversations).
- ``plans``: whole jobs, each a function of ``(spark, data_dir)`` that reads the named tables
  and returns a DataFrame; several also write their result as a table.
- ``streaming``: Structured Streaming versions of the rating, question and chat jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package are shipped to executors by value, so Python workers
# need no installed copy of the package (only its third-party imports).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
