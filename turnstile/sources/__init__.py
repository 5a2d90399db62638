"""I/O for declared input tables, file formats, materialized tables and remote services."""
