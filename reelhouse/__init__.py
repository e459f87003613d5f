"""Ratings analytics and recommendation on Spark DataFrames.

The package curates a large rating log into a dense training set, reads
structured fields out of catalog titles, validates user preference profiles,
fits and evaluates a matrix factorization with ``spark.ml``, ranks the best
and worst predicted movies for many users at once, loads exported CSV files
and turns captured HTML pages into a table of elements.

Layout:

* ``functions``  column expressions (text, rating rules, formatting, factors)
* ``operators``  DataFrame -> DataFrame transforms composed from built-ins
* ``sources``    table, CSV and bucketed-table input and output
* ``plans``      named jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the log and page jobs
"""

__version__ = "0.1.0"
