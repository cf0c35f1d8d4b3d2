-- uses: clean_flights
SELECT DISTINCT fl_date, year(fl_date)::INT AS year, month(fl_date)::INT AS month, day(fl_date)::INT AS day,
    week(fl_date)::INT AS week_of_year, (isodow(fl_date) - 1)::INT AS day_of_week
FROM clean_flights
