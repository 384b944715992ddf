"""zipfolio: monthly consumer-credit analytics at ZIP+4 grain on Spark.

Subpackages: ``functions`` (column builders), ``sources`` (readers, writers, the processed store),
``operators`` (DataFrame operators), ``plans`` (jobs over the source tables) and ``streaming``
(Structured Streaming jobs).  ``schemas`` holds the table layouts.
"""

__version__ = "0.1.0"
