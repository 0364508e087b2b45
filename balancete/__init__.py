"""Spark jobs for health insurers' published financial statements.

The packages are layered in this order:

- ``functions``: column expressions for amounts, dates, names, HTML and URLs.
- ``operators``: skew-resistant joins, windows and graph operations.
- ``sources``: folders, archives, delimited files, versioned tables and SQL databases.
- ``plans``: reports and analyses, expressed as DataFrame transformations.
- ``jobs`` and ``streaming``: restartable loads and merges that write tables.
- ``queries``: every plan and job, bound to a folder of Parquet tables.
"""

__version__ = "0.1.0"
