-- uses: route_day_metrics
SELECT fl_date, origin, dest, actual_vs_sch_time FROM route_day_metrics
