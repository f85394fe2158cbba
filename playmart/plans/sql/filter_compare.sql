SELECT * FROM object_listing WHERE size_bytes > 0
