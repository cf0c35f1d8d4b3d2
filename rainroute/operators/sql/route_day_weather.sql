-- uses: join_departure_weather, daily_precipitation
SELECT m.*, pcpn AS pcpn_arr FROM join_departure_weather AS m JOIN daily_precipitation ON faa = dest AND date = fl_date
