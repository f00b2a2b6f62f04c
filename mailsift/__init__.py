"""mailsift: turn raw mail into tables and sort messages into folders with Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``mailsift.functions``  -- column expressions: header and body parsing, tokens,
  folder tagging, JSON request decoding.
* ``mailsift.sources``    -- readers and writers: CSV exports, trees of message
  files, Parquet tables, JSON lines.
* ``mailsift.operators``  -- table operators: splitting, features, models,
  evaluation, profiling reports and sketches.
* ``mailsift.plans``      -- end-to-end batch jobs (ingest, train, score).
* ``mailsift.streaming``  -- the same jobs as Structured Streaming queries.

The caller owns the SparkSession; paths, categories and model settings are
arguments.
"""

__version__ = "0.1.0"
