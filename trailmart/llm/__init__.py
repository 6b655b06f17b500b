"""Text preprocessing for language-model training: filtering, deduplication, scrubbing, formatting and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full. Offsets are zero-based code point indices, and end offsets are exclusive.
- An operator that adds columns preserves all rows, including duplicates, and all other columns. An added
  column replaces any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
