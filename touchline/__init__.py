"""touchline: a Spark-native analytics engine for football-feed snapshot archives.

Raw feed snapshots (whole JSON envelopes, one per fetched file) are gated, flattened
into typed staging tables, reduced to current league tables and match predictions,
checked, and summarised -- all as DataFrame plans that Catalyst optimises and
executes across the cluster.

Subpackages
-----------
functions   column expressions: JSON document access, exact arithmetic, path parsing
sources     raw tables, whole-file snapshot reading, archive writing, publishing
operators   DataFrame -> DataFrame operators (gate, staging, marts, reports, checks)
streaming   Structured Streaming jobs: incremental load, streaming staging, upserts
plans       composed jobs (publish the marts, daily refresh)
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
