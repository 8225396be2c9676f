"""Spark jobs for e-commerce product analytics.

Raw activity records (one user, one session and one purchase attempt each) are cleaned,
modelled as a star schema, validated and reported on. See README.md for the package layout.
"""

__version__ = "0.2.0"
