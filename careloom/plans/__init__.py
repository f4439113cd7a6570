"""Load jobs, defining which tables are built, their load order and their rerun behavior."""
