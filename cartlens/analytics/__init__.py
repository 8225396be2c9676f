"""Behavioural analytics: retention, customers, journeys, concurrency, linked accounts, estimates.

These jobs read activity data rather than the fact table, so churned users remain identifiable.
"""
