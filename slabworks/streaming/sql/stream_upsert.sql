SELECT * FROM upsert_catalog
