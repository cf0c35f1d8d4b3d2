-- uses: route_day_metrics, daily_precipitation
SELECT m.*, pcpn AS pcpn_dep FROM route_day_metrics AS m JOIN daily_precipitation ON faa = origin AND date = fl_date
