"""Business reports on the star schema.

The fact table is pre-aggregated to each report's grain before the shuffle. Joins and windows then
process one row per key, so hot keys such as the walk-in customer or a best seller cause no skew.
"""
