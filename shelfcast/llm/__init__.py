"""Text corpus preparation for language-model training: scoring, deduplication, decontamination and mixing.

Every operator selects the columns it needs before adding its own, so extra input columns are ignored and cannot
cause name collisions. Operators that take a table with ids handle null and duplicate ids consistently, as
described in ``rows.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
