"""Spark jobs for cross-sell propensity modelling on insurance and annuity portfolios."""

__version__ = "0.1.0"
