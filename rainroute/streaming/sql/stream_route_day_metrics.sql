-- uses: route_day_metrics
SELECT * FROM route_day_metrics
