"""claimlens: health-insurance claim screening on Apache Spark.

The package loads claim feeds, turns logged model replies into a typed fraud
analysis table, runs cross-claim red-flag detectors, chunks and indexes
investigation guides for similarity search, and reports rates, trends and
detection quality.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL / DataFrame expressions, so Catalyst plans the
work and it scales with the cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package used inside Python tasks travel with the task,
    # so executors need no separate installation of the package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
