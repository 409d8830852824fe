"""Storage I/O: dataset definitions, CSV readers, table writers and work directories."""
