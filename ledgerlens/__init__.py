"""ledgerlens: forensic-accounting analytics on firm-year panels, built on Spark.

The library turns a raw delivery of firm-year financial statements into an
enriched panel of forensic ratios, profiles and screens it, splits it by time
without label leakage, cleans it with statistics fitted on training rows only,
trains tree ensembles for rare misstatement labels, evaluates them and explains
their scores with exact tree Shapley values. Every step is a DataFrame job.
"""

import sys

from pyspark import cloudpickle

from ledgerlens.schema import PanelSpec, SplitSpec

# Functions of this package that run inside Python workers (pandas and Arrow
# batch steps) travel by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["PanelSpec", "SplitSpec"]
