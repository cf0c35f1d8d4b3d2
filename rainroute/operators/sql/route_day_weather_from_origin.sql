-- uses: join_departure_weather
SELECT *, pcpn_dep AS pcpn_arr FROM join_departure_weather
