-- uses: bronze_parse_full
SELECT * FROM bronze_parse_full WHERE ingest_date = DATE '2025-11-04'
