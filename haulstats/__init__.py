"""PySpark jobs that turn a parcel carrier's stop logs and route summaries into statistics and models.

``functions``  column expressions that parse the text formats
``sources``    input tables, raw files and plain-text exports
``storage``    crash-safe output folders and tables
``operators``  DataFrame transformations: parsing, roll-ups, joins, statistics
``models``     regression, clustering and classification, fitted for all groups at once
``plans``      end-to-end batch jobs over input tables or raw files
``streaming``  the same results, updated incrementally as data arrives
"""

__version__ = "0.1.0"
