"""Dashboard queries: four tiles, four panels and their data freshness."""
