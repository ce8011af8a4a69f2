"""Operators that turn a raw text corpus into training data for a language model.

All operators follow three conventions. Null text is treated as an empty string. Operators that add
columns return each input row once with all its columns, overwriting any with a conflicting name.
Model fitting and intermediate tables are computed eagerly, when the operator is called.
"""

from pyspark import cloudpickle

import strataframe

# Pickle task code by value so executors do not need the library installed. Register the whole
# package to include the shared helpers that model classes reference.
cloudpickle.register_pickle_by_value(strataframe)
