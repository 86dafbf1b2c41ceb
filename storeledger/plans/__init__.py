"""Jobs over a folder of raw tables."""
