SELECT table_name, split_part(spec, ' ', 1) AS column_name, position::INT AS position,
    split_part(spec, ' ', 2) AS data_type, width
FROM (
    SELECT table_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS position, len(specs) AS width
    FROM (VALUES
        ('flights', ['carrier varchar(2)', 'fl_num int', 'origin varchar(3)', 'dest varchar(3)', 'crs_dep_time int',
            'crs_arr_time int', 'weekday int', 'first_flight_in_ds date', 'last_flight_in_ds date']),
        ('dates', ['fl_date date', 'year int', 'month int', 'day int', 'week_of_year int', 'day_of_week int']),
        ('airports', ['name string', 'faa varchar(3)', 'state varchar(2)', 'long float', 'lat float', 'elev float']),
        ('final_dataset', ['fl_date date', 'origin varchar(3)', 'dest varchar(3)', 'sum_delays_arrival float',
            'sum_delays_weather float', 'qty_flights int', 'scheduled_el_time float', 'actual_el_time float',
            'actual_vs_sch_time float', 'sum_cancelled float', 'sum_diverted float', 'delays_above_30 float',
            'delays_above_15perc float', 'count_weather_canc float', 'pcpn_dep float', 'pcpn_arr float'])
    ) AS definitions(table_name, specs)
)
