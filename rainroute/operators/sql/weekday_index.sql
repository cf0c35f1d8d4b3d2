-- uses: dim_dates
SELECT fl_date, day_of_week FROM dim_dates
