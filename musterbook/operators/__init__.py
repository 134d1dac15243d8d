"""General-purpose DataFrame operators that never collect an unbounded group into a single task."""
