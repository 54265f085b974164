"""Jobs: named queries over a folder of tables, and the refresh cycle."""
