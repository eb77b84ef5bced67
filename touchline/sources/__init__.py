"""Reading and writing the archive: raw tables, snapshot files, published models."""
