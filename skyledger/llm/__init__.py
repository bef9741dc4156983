"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. See README.md in this folder for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
