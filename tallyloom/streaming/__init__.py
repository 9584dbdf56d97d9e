"""Tables maintained incrementally with Structured Streaming.

Late data is always included, so no watermarks are used, and results do not depend on arrival order,
batch boundaries or restarts. State is kept in Spark's state store, where a batch reads only the
keys it affects. A join or deduplication would shuffle all raw rows of a hot customer key to one
task, so rows are first pre-aggregated within each task.
"""
