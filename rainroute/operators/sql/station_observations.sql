-- uses: airport_readings
SELECT uid, name, faa, state, long, lat, elev, date, year(date)::INT AS year, month(date)::INT AS month,
    day(date)::INT AS day, dayofyear(date)::INT AS day_of_year, pcpn
FROM airport_readings
QUALIFY row_number() OVER (PARTITION BY uid, date ORDER BY fetched_at DESC, request_id DESC, entry DESC) = 1
