"""Document sources: the web source, the landing zone and input tables."""
