"""Hearthbook: household transaction ledgers on Apache Spark.

The package is layered, and each layer imports only those listed before it:

``functions``  column expressions for money, dates and text
``operators``  DataFrame transformations
``sources``    file formats and warehouse table storage
``learning``   models trained on a household's manual edits
``plans``      restartable batch jobs that write tables
``streaming``  Structured Streaming equivalents of the batch jobs
``queries``    every job as a function of a SparkSession and a directory of input tables
"""

__version__ = "0.1.0"
