SELECT * FROM zone_edition
