-- uses: clean_flights, daily_precipitation
SELECT f.*, dep.pcpn AS pcpn_dep, arr.pcpn AS pcpn_arr,
    CASE WHEN dep.pcpn > 0 THEN 'wet' WHEN dep.pcpn IS NULL THEN 'unknown' ELSE 'dry' END AS rain
FROM clean_flights AS f
LEFT JOIN daily_precipitation AS dep ON dep.faa = origin AND dep.date = fl_date
LEFT JOIN daily_precipitation AS arr ON arr.faa = dest AND arr.date = fl_date
