"""End-to-end jobs that write tables: clean build, warehouse load, collection, sync."""
