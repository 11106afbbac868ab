"""Reports on clicks, visitors and their navigation paths."""
