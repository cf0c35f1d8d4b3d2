-- uses: filter_date_window
SELECT * FROM filter_date_window WHERE origin IS NOT NULL AND dest IS NOT NULL
