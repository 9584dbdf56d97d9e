"""Bank analytics: customer node allocations and account activity.

``nodes`` has one row per stay (a period during which a customer is allocated to a network node).
``txns`` has one row per transaction.
"""
