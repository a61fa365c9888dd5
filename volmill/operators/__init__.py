"""DataFrame transformations.

All operators follow the same rule for data skew. Raw rows may be arbitrarily skewed by key, so they only go through
filters, joins whose skewed partitions Spark can split, and aggregations with a map-side combine. Window functions run
afterwards, on partitions bounded by the timestamps in a session, the days in a calendar, or a prior size check.
"""
