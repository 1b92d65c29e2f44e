"""Reading the feeds and persisting tables."""
