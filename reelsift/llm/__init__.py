"""Operators that prepare a text corpus for language-model training.

All except `clustering` take a DataFrame with a `text` column, and some also read `doc_id`. They share these rules:

- Null text is treated as an empty string, and text is never truncated.
- `doc_id` may be duplicated or missing. Rows are identified by their text.
- An operator that adds columns overwrites existing columns of the same name and preserves all others.
- Empty input produces an empty DataFrame with the usual output schema.

Code that runs inside tasks is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
