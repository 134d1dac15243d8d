"""Data quality checks for source extracts, alternative definitions and outputs awaiting publication."""
