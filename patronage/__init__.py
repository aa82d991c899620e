"""Customer segmentation and cohort retention for retail invoice lines, on Apache Spark."""

import sys

from pyspark import cloudpickle

from patronage.profiles import EXPLORATORY, MAIN, STRICT, Profile, Rounding

# Pickle by value so the few Python helpers used inside tasks are serialised with them,
# and the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["EXPLORATORY", "MAIN", "STRICT", "Profile", "Rounding"]
