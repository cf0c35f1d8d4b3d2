-- uses: audit_multi_day_totals, station_observations, daily_precipitation
WITH shares AS (
    SELECT o.faa, o.date, sum(floor((round(total_pcpn * 100) + (o.date - start_date)) / days)) AS hundredths
    FROM audit_multi_day_totals AS t
    JOIN station_observations AS o ON o.uid = t.uid AND o.date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT faa, date, d.pcpn AS measured_pcpn, hundredths / 100 AS spread_pcpn,
    list_sum([round(d.pcpn * 100), hundredths]) / 100 AS pcpn
FROM daily_precipitation AS d LEFT JOIN shares USING (faa, date)
