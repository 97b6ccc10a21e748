"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Operators take DataFrames and read only the columns listed in their docstrings. Operators that
return input rows pass all other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only third-party packages, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
