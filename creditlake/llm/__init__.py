"""Training-data preparation: filtering, de-duplication, search, counting and mixing of text.

Each module holds one operator over DataFrames; :mod:`creditlake.llm.jobs` has the
jobs that apply them to a folder of tables.

Functions that run in Python workers are sent to them by value, so executors need this
package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
