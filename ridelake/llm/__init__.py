"""Text preprocessing for LLM training: filtering, deduplication, scoring, formatting and mixing.

Document operators read ``doc_id``, ``text`` and any other columns they document. Extra columns never affect
the result, regardless of their names. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so they ship with each task and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
