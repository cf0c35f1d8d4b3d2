-- uses: dim_flights, dim_dates, dim_airports, route_day_weather
SELECT table_name, if(count(fields) > 0, 'staged', 'empty') AS status, count(fields) AS row_count,
    coalesce(sum(len([f FOR f IN fields IF coalesce(f, '') = ''])), 0)::BIGINT AS null_fields
FROM unnest(['flights', 'dates', 'airports', 'final_dataset']) AS names(table_name)
LEFT JOIN (
    SELECT 'flights' AS table_name, [unpack(COLUMNS(*)::VARCHAR)] AS fields FROM dim_flights
    UNION ALL SELECT 'dates', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_dates
    UNION ALL SELECT 'airports', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_airports
    UNION ALL SELECT 'final_dataset', [unpack(COLUMNS(*)::VARCHAR)] FROM route_day_weather
) USING (table_name)
GROUP BY table_name
