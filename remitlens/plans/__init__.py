"""Query plan building blocks that stay parallel under key skew.

The operators are built on these, so each scaling decision is implemented and tested once.
"""
