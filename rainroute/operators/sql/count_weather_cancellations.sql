-- uses: route_day_metrics
SELECT fl_date, origin, dest, count_weather_canc FROM route_day_metrics
