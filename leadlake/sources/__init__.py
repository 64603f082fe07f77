"""Reading, landing, syncing and publishing tables."""
