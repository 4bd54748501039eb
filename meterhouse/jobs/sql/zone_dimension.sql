SELECT * RENAME (locationid AS location_id) FROM zone_lookup
