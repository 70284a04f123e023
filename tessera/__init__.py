"""tessera: prize draws, quiz grading and keyed table ingestion on Spark.

The library is a set of functions over DataFrames:

* ``tessera.sources``   read delimited load files, SQL ``INSERT`` dumps and
  scripts, and JSON question banks into typed DataFrames;
* ``tessera.operators`` key and column rules, fair reproducible draws,
  per-attempt sampling and grading;
* ``tessera.plans``     complete jobs that read a folder of Parquet tables,
  run the operators, write versioned result tables and return a DataFrame;
* ``tessera.streaming`` the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
