"""sirenflow: emergency-dispatch incident analytics on Spark DataFrames.

Raw incident records are landed from a paged API or files, staged (cleaned,
typed, one latest version per incident), checked, enriched with calendar parts
and code lookups, and summarised into reports. Every step is a DataFrame
function, so Catalyst plans the whole chain and it scales with the cluster.
"""

__version__ = "0.1.0"
