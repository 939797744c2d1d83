"""Table-level entry points: each reads a folder of Parquet tables and returns a result DataFrame.

Every function here takes ``(spark, folder)`` plus optional parameters. The upper-case string constants
beside them are DuckDB SQL stating the same result over views named after the tables; the tests compare
the Spark results with them.
"""
