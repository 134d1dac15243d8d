"""DataFrame plans for the census tables, orchestrated by ``census.Census``."""
