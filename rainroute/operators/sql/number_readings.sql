SELECT uid, row_id::INT AS row_id, sdate + row_id::INT - 1 AS date, year(date)::VARCHAR AS year_label,
    month(date)::VARCHAR AS month_label, dayofyear(date)::VARCHAR AS day_label, reading[1] AS pcpn
FROM (
    SELECT uid, sdate, unnest(generate_series(1, greatest(len(readings), 1))) AS row_id, unnest(readings) AS reading
    FROM station_archive
)
