"""Prepare a text corpus for training language models: filter, deduplicate, scrub and pack it.

Also supports WARC archiving, keyword search, and auditing how the filters interact.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column; some also read
`lang`. They select only those columns first, so other input columns never collide with internal
ones. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
