"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``; some operators also read ``lang`` or
``source``. Nulls and duplicate rows are allowed. Offsets are zero-based code point positions, and
spans are end-exclusive. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
