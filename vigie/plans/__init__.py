"""End-to-end jobs: each reads a folder of tables and returns one result DataFrame.

Every function takes ``(spark, folder)``; the folder holds one ``<name>.parquet``
per table.
"""
