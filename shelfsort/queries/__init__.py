"""Catalog queries, one module per area; each is a function of (spark, data_dir).

``data_dir`` is the folder that holds the catalog tables as
``{name}.parquet`` (see ``shelfsort.sources.tables``).  Each function reads
what it needs, runs one job of the package over the whole tables and
returns the result lazily; nothing is collected.  Defaults for parameters
(quotas, seeds, sample sizes) are the catalog's production settings.
"""
