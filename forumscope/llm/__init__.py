"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- A report has one row per input row, and duplicate rows get identical results.
- Ids may be null or duplicated. Rows with the same id but different text are distinct documents.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result.
- Reports ignore extra columns and filters pass them through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
