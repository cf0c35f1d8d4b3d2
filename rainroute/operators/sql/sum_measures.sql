-- uses: route_day_metrics
SELECT fl_date, origin, dest, sum_delays_arrival, sum_delays_weather, scheduled_el_time, actual_el_time, sum_cancelled,
    sum_diverted
FROM route_day_metrics
