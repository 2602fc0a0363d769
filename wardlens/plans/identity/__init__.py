"""Hospital entity resolution: deduplication, id matching and cross-dataset conflict detection."""
