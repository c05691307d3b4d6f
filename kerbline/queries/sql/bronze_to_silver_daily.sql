WITH yesterday AS MATERIALIZED (FROM bronze_vehicles WHERE ingest_date = DATE '2025-11-04')
SELECT * FROM (WITH bronze_vehicles AS (FROM yesterday) FROM {bronze_arrivals})
