"""Operators for preparing language-model training data: filtering, de-duplication, search,
mixing, archiving, tokenisation and shard placement of large text corpora."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
