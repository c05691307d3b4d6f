-- uses: fact_stop_arrival
SELECT * FROM fact_stop_arrival
