-- The file format changes no value.
SELECT * FROM {ingest_quotes}
