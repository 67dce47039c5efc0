"""Text corpus preprocessing for language model training.

The operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. They read
only their documented columns, so other columns may have any name. Null text is treated as empty,
text is never truncated, and empty input gives an empty result. A *word* is a sequence of characters
other than ASCII whitespace. Ids are expected to be unique; each operator documents how it handles
null or duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
