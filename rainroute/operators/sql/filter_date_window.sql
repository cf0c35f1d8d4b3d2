SELECT * FROM flight_records WHERE fl_date BETWEEN '2016-12-01' AND '2017-11-30'
