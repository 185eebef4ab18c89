"""Spark jobs that inventory, migrate and reconcile a source-control and work-item estate."""

import sys

from pyspark import cloudpickle

from migration_lens.session import build_session
from migration_lens.sources.estate import Estate

__all__ = ["Estate", "build_session"]

# Pickle the package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
