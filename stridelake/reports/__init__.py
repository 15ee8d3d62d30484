"""Reports on data quality, consent, identity, alignment and activity.

Where possible, reports pre-aggregate readings to one row per key before joining to customers.
This keeps the join small and avoids skew from high-volume accounts.
"""
