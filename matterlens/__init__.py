"""matterlens: case-pipeline analytics on Apache Spark.

Loads and audits a nine-table case-management extract (claimants, matters and
their child tables), cleans it, and computes funnel, service-level,
productivity, backlog, settlement, forecasting and completion-risk reports as
lazy Spark DataFrames.  Every report is a function from DataFrames to a
DataFrame; the ``plans`` package wires them to files for scheduled refreshes.
"""

__version__ = "0.1.0"
