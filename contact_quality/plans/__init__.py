"""Query plans over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, reads the input tables it
needs from ``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame.
"""
