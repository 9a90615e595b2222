"""regscope: search statistics and value suggestions over a registry of
measuring-instrument types, written as Spark DataFrame and Structured
Streaming jobs.

Layout:
  sources/    explicit schemas, table readers and the versioned table writer
  functions/  column expressions shared by the operators (criteria, text, JSON)
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs that read the registry and log tables and run the operators
  streaming/  the same jobs over unbounded inputs
"""

ATTRIBUTES = ("mit_number", "mit_title", "mit_notation", "mi_modification")
