"""tidemark: a PySpark library that turns a raw housing-market feed into a typed, queryable table.

Subpackages:

* ``functions``: column expressions (lenient dates, strict conversions, text helpers);
* ``sources``: the gzip TSV feed reader, Parquet outputs and the raw zone, the stage;
* ``operators``: cleaning, profiling, conversion, stage loads, analytics, data quality, models;
* ``plans``: whole jobs (the monthly refresh, transforms) and ready-to-run queries;
* ``streaming``: continuous ingestion of staged files, notifications and feed files.
"""

__version__ = "0.1.0"
