"""Table-level operators: snapshots, changes, routing, extraction, requests."""
