-- uses: dim_dates
SELECT fl_date, week_of_year FROM dim_dates
