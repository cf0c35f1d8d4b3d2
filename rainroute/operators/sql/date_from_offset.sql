-- uses: airport_readings
SELECT request_id, entry, uid, date, pcpn FROM airport_readings
