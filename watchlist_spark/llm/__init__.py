"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- text is never truncated, regardless of length;
- rows with a null id are dropped, since results could not reference them;
- duplicate rows are processed and reported once per occurrence;
- empty input produces an empty result with the usual schema;
- extra columns never affect results, regardless of name. Operators that return documents preserve them.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
