SELECT DATE '2016-12-01' + i::INT AS date FROM range(365) AS days(i)
