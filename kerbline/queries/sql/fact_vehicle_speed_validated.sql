-- uses: fact_vehicle_speed
SELECT * FROM fact_vehicle_speed
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND speed BETWEEN 0 AND 120
