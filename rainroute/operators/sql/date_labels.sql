-- uses: number_readings
SELECT DISTINCT date, year_label, month_label, day_label FROM number_readings
