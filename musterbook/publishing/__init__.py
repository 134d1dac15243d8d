"""Jobs that write the published tables individually, all together, or year by year."""
