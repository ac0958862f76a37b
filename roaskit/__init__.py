"""roaskit: return-on-ad-spend analytics as Spark DataFrame jobs.

The library loads raw order and campaign rows, keeps the latest version of
each order, drops invalid orders, and builds the daily gold table of revenue,
ad spend, ROAS and cost per acquisition, plus the reports, incremental and
streaming refreshes and the ROAS regression built on top of it.

Modules:

* ``functions``  column expressions (date parsing, ratios, CSV fields, draws)
* ``sources``    table readers, landed CSV parsing, zone tables, CSV export
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read a folder of tables and write zones
* ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
