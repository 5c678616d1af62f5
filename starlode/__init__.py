"""Review mining and rating prediction on Apache Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame algorithms
``sources``    readers, writers and the table store
``jobs``       batch jobs from input paths to output paths
``streaming``  Structured Streaming jobs that keep stored tables up to date
``plans``      named queries over a directory of Parquet tables
"""

__version__ = "0.1.0"
