-- uses: route_day_metrics
SELECT fl_date, origin, dest, qty_flights FROM route_day_metrics
