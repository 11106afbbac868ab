"""Reports on orders, revenue and their drivers."""
