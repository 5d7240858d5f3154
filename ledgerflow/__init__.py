"""Quarterly claims-expense analytics for health-plan operators, on Spark.

The package turns quarterly accounting ledgers (zipped CSV, TXT or XLSX files
with drifting headers and mixed encodings) and the operator registry into typed
tables and answers questions about expense growth, state totals and operators
that spend above the quarter's mean.

Layout:

* ``functions`` - ``Column -> Column`` helpers (money, tax ids, periods, text).
* ``sources``   - readers: archive listings, ZIP members, CSV dialects, listing pages.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (filters, joins,
  aggregates, dedup, audits, surrogate keys).
* ``sinks``     - CSV and ZIP exports, typed warehouse tables.
* ``plans``     - end-to-end jobs composed from the above.
* ``streaming`` - incremental ingestion and streaming consolidation.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
