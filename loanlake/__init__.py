"""Default labels, a feature store and credit-risk reports from a lender's monthly feeds."""

__version__ = "0.1.0"
