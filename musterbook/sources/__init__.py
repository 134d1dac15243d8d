"""Utilities for reading extracts and writing tables."""
