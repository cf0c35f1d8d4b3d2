-- uses: daily_precipitation
SELECT * FROM daily_precipitation
