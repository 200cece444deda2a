"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators read ``doc_id`` and ``text`` and ignore all
other columns, regardless of name. Reports define their own output schema; filters preserve the input schema.
"""

from pyspark import cloudpickle

import tillbook

# Pickle task code by value, so executors need the third-party dependencies but not tillbook itself.
cloudpickle.register_pickle_by_value(tillbook)
