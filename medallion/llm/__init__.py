"""Jobs that prepare text corpora for language-model training.

Functions of this package that run inside Spark tasks travel with their code, so executors need numpy, pyarrow and
the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
