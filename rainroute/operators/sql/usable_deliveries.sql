SELECT * FROM flight_deliveries
WHERE fl_date BETWEEN '2016-12-01' AND '2017-11-30' AND origin IS NOT NULL AND dest IS NOT NULL
