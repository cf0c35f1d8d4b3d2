-- uses: number_readings
SELECT uid, date, pcpn,
    if(regexp_full_match(pcpn, ' *[+-]?(0*\d{1,7}(\.\d*)?|\.\d+) *'), try_cast(pcpn AS DECIMAL(10, 2)), NULL) AS inches
FROM number_readings
