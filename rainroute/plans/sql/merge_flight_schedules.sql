-- uses: clean_flights, usable_deliveries
SELECT op_carrier AS carrier, op_carrier_fl_num AS fl_num, origin, dest, crs_dep_time, crs_arr_time,
    (isodow(fl_date) - 1)::INT AS weekday, min(fl_date) AS first_flight_in_ds, max(fl_date) AS last_flight_in_ds,
    CASE
        WHEN count(delivery_id) = count(*) THEN 'inserted'
        WHEN min(fl_date) < min(fl_date) FILTER (delivery_id IS NULL)
            OR max(fl_date) > max(fl_date) FILTER (delivery_id IS NULL) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (FROM clean_flights UNION ALL BY NAME FROM usable_deliveries)
GROUP BY 1, 2, 3, 4, 5, 6, 7
