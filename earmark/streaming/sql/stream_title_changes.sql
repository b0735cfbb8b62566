SELECT * FROM $upsert_titles
