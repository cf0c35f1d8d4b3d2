-- uses: route_day_metrics, daily_precipitation
SELECT m.*, pcpn AS pcpn_arr FROM route_day_metrics AS m JOIN daily_precipitation ON faa = dest AND date = fl_date
