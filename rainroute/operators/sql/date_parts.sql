-- uses: dim_dates
SELECT fl_date, year, month, day FROM dim_dates
