-- uses: agg_arrivals_daily
SELECT * FROM agg_arrivals_daily
