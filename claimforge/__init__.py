"""claimforge: insurance-claim intake and analytics on Spark.

Raw claim feeds are checked against business rules in one Spark projection,
failing rows are quarantined with reason codes, valid rows are enriched into a
partitioned lake table, and bronze / silver / gold analytics, model tables,
data tests and an audit trail are built on top with DataFrame operations.
"""

__version__ = "0.1.0"
