"""Text preprocessing for language model training: extraction, scoring, deduplication, mixing, tokenization and search.

Operators implemented as column functions process each row independently: duplicate rows get identical results, empty
input produces empty output, and other columns are preserved regardless of their names.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped with the tasks, so
executors need its third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
