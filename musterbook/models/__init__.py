"""Projections and statistical models of the workforce."""
