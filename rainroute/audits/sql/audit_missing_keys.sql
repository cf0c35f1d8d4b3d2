SELECT count(*) AS total_rows,
    count(*) FILTER (fl_date IS NULL OR origin IS NULL OR dest IS NULL) AS missing_any,
    count(*) - count(fl_date) AS missing_date,
    count(*) - count(origin) AS missing_origin,
    count(*) - count(dest) AS missing_dest,
    (SELECT count(*) FROM flight_records WHERE COLUMNS(*) IS NULL) AS wholly_null
FROM flight_records
