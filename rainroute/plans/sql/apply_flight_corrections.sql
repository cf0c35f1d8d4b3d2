-- uses: clean_flights, usable_deliveries
SELECT * EXCLUDE received_at
FROM (FROM clean_flights UNION ALL BY NAME SELECT DISTINCT * FROM usable_deliveries)
QUALIFY rank() OVER (
    PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time
    ORDER BY received_at DESC NULLS LAST, delivery_id DESC
) = 1
