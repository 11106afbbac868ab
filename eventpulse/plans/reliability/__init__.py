"""Reports on errors, outages and how well they are detected."""
