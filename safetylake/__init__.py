"""Drug-trial safety data on Spark: ingest, cleaning layers, safety metrics and site risk.

Functions of this package that run inside Python workers (the landed-file parsers and the
per-study clustering) are pickled by value, so executors need no installed copy of it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
