"""Reading the raw tables and writing snapshots."""
