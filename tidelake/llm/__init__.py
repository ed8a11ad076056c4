"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Document operators take a DataFrame with `doc_id` and `text` columns and return one row per input
row, with annotation columns added. Other columns pass through, unless an annotation of the same
name replaces them. Unless an operator documents otherwise, null text is treated as empty, ids may
be null or duplicated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
