-- uses: route_day_metrics, daily_precipitation
SELECT m.*, dep.pcpn AS pcpn_dep, arr.pcpn AS pcpn_arr,
    CASE
        WHEN dep.faa IS NULL THEN if(arr.faa IS NULL, 'neither', 'dest_only')
        ELSE if(arr.faa IS NULL, 'origin_only', 'both')
    END AS weather_rows
FROM route_day_metrics AS m
LEFT JOIN daily_precipitation AS dep ON dep.faa = origin AND dep.date = fl_date
LEFT JOIN daily_precipitation AS arr ON arr.faa = dest AND arr.date = fl_date
