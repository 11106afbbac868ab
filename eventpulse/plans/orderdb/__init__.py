"""Reports on the order database's change data capture (CDC) feed."""
