"""Jobs over a folder of input tables.

Every job takes ``(spark, tables_dir, ...)``, reads the tables it needs with
their declared schemas and returns a DataFrame. Jobs that maintain a table
write it under ``out_dir`` (default: a fresh folder under the session's
``spark.checkpoint.dir``) and return the written table.
"""
