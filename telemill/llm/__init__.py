"""Operators that prepare a text corpus for language-model training.

Documents are rows with an integer `doc_id` and a `text`; some operators also read `lang` and
`source`. See `corpus.deduplicate_by_id` for how null and duplicate ids are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
