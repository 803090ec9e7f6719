"""changeflow: change-data and history tables for sales leads, built on Spark.

Raw invoice lines land as strings (bronze), are typed and deduplicated into a
keyed table (silver), and become lead events from which the gold layer keeps a
current snapshot (SCD1), status and agent interval histories (SCD2), an
engagement leaderboard and an SLA report.  Every step is a DataFrame function;
the storage helpers in :mod:`changeflow.sources.tables` publish outputs and the
change-feed cursor together so a stopped run never leaves readers inconsistent.
"""

__version__ = "0.1.0"
