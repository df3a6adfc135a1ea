"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- the output has one row per input row, including duplicates, and is empty for empty input;
- other columns pass through, and result columns overwrite input columns of the same name;
- documents with a null ``doc_id`` sort last, and different texts that share an ID are treated as
  distinct documents, ordered by text hash.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
