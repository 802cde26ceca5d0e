"""Prepare a text corpus for language-model training: filter, deduplicate, scrub, count, mix."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
