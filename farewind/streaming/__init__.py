"""Streaming jobs that process files as they land in the input directory.

Late data is always accepted, so a watermark cannot bound the state store. State that grows with the number of flights
is kept in day-partitioned tables instead: a micro-batch reads only the partitions it affects, and inactive days cost
nothing. Every batch handler is idempotent, so Spark can safely replay an interrupted micro-batch.
"""
