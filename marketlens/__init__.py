"""marketlens: retail, price-series, text and stream analytics on Spark DataFrames.

Sub-packages:

* ``sources``   - declared schemas, table and file readers, text and table sinks.
* ``functions`` - column expressions (splitting, dates, money, synthetic phones).
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, joins, ranking, windows...).
* ``plans``     - end-to-end batch jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs over landed files, sockets or a message log.
"""

__version__ = "0.1.0"
