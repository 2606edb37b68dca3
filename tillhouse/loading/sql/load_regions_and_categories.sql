SELECT * FROM loaded_lookups
