"""Text corpus preprocessing for language model training.

A *document* table has an integer ``doc_id`` column, a ``text`` column and, for some operators, a ``source``
column. All are nullable, and the table may be empty or contain duplicate rows. Other columns are passed
through, except that an output column overwrites an input column of the same name.

Operators that run Python code are pickled by value, so executors need numpy, pyarrow and the tokenizer
libraries installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
