"""Operators that prepare a text corpus for language model training: filtering, deduplication and tokenization.

All operators read the `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated.
- Output columns overwrite input columns of the same name. Other extra columns are allowed.
- Row-wise operators (quality, language, byte-pair encoding) return every input row.
- The other operators are keyed by id. They drop rows with a null id and deduplicate by id, keeping the
  row with the lexicographically greatest text (see `frames.deduplicate_by_id`).
- Empty input produces an empty result.

The package is pickled by value along with the functions that Spark runs, so executors need NumPy, pandas,
PyArrow and tokenizers, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
