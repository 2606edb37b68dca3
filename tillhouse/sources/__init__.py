"""Input readers, table storage and persistence of intermediate results."""
