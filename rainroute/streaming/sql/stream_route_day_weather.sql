-- uses: route_day_weather
SELECT * FROM route_day_weather
