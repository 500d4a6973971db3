"""tablelearn: supervised learning on large tables, written as Spark jobs.

The library reads labelled records, profiles and cleans them, encodes and
splits them reproducibly, trains and tunes classifiers, scores held-out rows
and evaluates the scores.  Every result, reports included, is a DataFrame.

Sub-packages:

* ``sources``   - readers and writers for raw text, CSV, LIBSVM and tables
* ``functions`` - column expressions: key hashes, safe ratios, tail probabilities
* ``operators`` - table operators: preparation, splits, profiles, metrics, scoring
* ``models``    - trainers and scorers built from Spark aggregations or Spark ML
* ``plans``     - end-to-end jobs over the passenger and model-run tables
* ``streaming`` - the same jobs kept up to date from streaming input
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and models shipped to executors (pandas UDFs, mapInPandas steps)
# carry the library's code with them, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
