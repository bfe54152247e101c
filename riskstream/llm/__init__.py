"""Text corpus preparation for language models: cleaning, deduplication, tokenization and archives.

Document operators read the columns ``doc_id`` and ``text``. Unless its docstring says otherwise,
an operator follows these rules:

- Null text is treated as an empty string, and empty input produces an empty result.
- Ids may be null or duplicated. Rows with the same id and text are one document, and each of them
  gets that document's result.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Texts are not truncated and all rows are processed. Intermediate data is stored under
  ``spark.checkpoint.dir``, so losing an executor costs only its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
