"""hydromart: a Spark-native refresh engine for water-quality monitoring snapshots.

The package turns a weekly full export of a monitoring database (stations, sampling
activities, results and their detail rows, plus export and run logs) into a validated,
query-ready warehouse, and offers the reports a data team runs over it. Every job is a
plan of DataFrame operators over Parquet; nothing is pulled through the driver.

Layout:

* ``sources``   - readers for snapshot tables, whole log files and file listings.
* ``functions`` - column expressions: measure parsing, time zones, distances, text.
* ``operators`` - DataFrame-to-DataFrame steps: versions, transforms, checks, reports.
* ``plans``     - the composed refresh: staging, publish by partition swap, markers.
* ``streaming`` - Structured Streaming variants of the upsert, count and watch jobs.
* ``jobs``      - one function per named job, taking ``(spark, snapshot_root)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends them to Python workers.

    Grouped-map and pandas UDF steps run functions of this package on the workers.
    Shipped by value, they need no copy of the package on each worker's import path,
    so a job runs the same from any working folder and on any cluster.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
