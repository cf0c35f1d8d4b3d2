-- uses: route_day_metrics
SELECT fl_date, origin, dest, delays_above_30, delays_above_15perc FROM route_day_metrics
