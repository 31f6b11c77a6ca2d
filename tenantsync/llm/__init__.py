"""Text preprocessing for language model training: filtering, deduplication, scanning, scoring and tokenization.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Operators read only the columns they specify, so
  extra columns may have any name. An output column overwrites an existing column of the same name.
- Texts are always processed in full, and empty input produces empty output. Invalid UTF-8 is decoded as U+FFFD.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and need only be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
