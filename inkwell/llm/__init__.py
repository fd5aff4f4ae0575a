"""Preparing text for language-model training: filtering, deduplicating,
mixing, encoding, scoring and searching documents at corpus scale.

Each module holds one operation with a general DataFrame interface and a
function of ``(spark, root)`` that applies it to a folder of tables."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks travel with the job, so executors
# need the libraries it uses but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
