"""sparkfeat: Spark-native click features, event streams, model training, scoring and a model registry.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
can push filters into the scans, prune columns and plan the shuffles. Table-level entry points, which read
a folder of Parquet tables and return a result, live in :mod:`sparkfeat.plans`.
"""

__version__ = "0.1.0"
