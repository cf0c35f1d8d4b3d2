-- uses: airport_readings, route_day_metrics, route_day_weather
WITH early_rain AS (
    SELECT faa, date, sum(
        if(regexp_full_match(pcpn, ' *[+-]?(0*\d{1,7}(\.\d*)?|\.\d+) *'), try_cast(pcpn AS DECIMAL(10, 2)), NULL)
    )::DOUBLE AS pcpn
    FROM (
        FROM airport_readings
        WHERE fetched_at < '2017-09-01'
        QUALIFY row_number() OVER (PARTITION BY uid, date ORDER BY fetched_at DESC, request_id DESC, entry DESC) = 1
    )
    GROUP BY ALL
), early_facts AS (
    SELECT fl_date, origin, dest, true AS existed, dep.pcpn AS old_pcpn_dep, arr.pcpn AS old_pcpn_arr
    FROM route_day_metrics
    JOIN early_rain AS dep ON dep.faa = origin AND dep.date = fl_date
    JOIN early_rain AS arr ON arr.faa = dest AND arr.date = fl_date
)
SELECT fl_date, origin, dest,
    CASE
        WHEN existed IS NULL THEN 'inserted'
        WHEN qty_flights IS NULL THEN 'deleted'
        WHEN pcpn_dep IS DISTINCT FROM old_pcpn_dep OR pcpn_arr IS DISTINCT FROM old_pcpn_arr THEN 'updated'
    END AS action,
    old_pcpn_dep, old_pcpn_arr, pcpn_dep, pcpn_arr
FROM early_facts FULL JOIN route_day_weather USING (fl_date, origin, dest)
WHERE action IS NOT NULL
