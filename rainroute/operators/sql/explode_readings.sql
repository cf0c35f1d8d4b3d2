-- uses: number_readings
SELECT uid, row_id - 1 AS "offset", pcpn FROM number_readings
