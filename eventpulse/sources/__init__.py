"""Data sources and sinks: topics, recorded datasets and catalog tables."""
