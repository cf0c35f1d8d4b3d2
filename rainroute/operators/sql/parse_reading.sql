-- uses: archived_amounts
SELECT pcpn, count(*) AS readings, any_value(inches)::DOUBLE AS inches FROM archived_amounts GROUP BY pcpn
