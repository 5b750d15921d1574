"""Raw feed files, the feed archive and stored tables."""
