SELECT * FROM (
    VALUES ('tourism_cities', ['tourists_count_cr']),
        ('movements', ['airport_count', 'rail_count', 'flights_per_day', 'trains_per_day']),
        ('poi', ['office_count', 'pg_count', 'col_uni_count', 'malls_count']),
        ('safety', ['safety_index', 'crime_rate']),
        ('third_parties', ['revenue_delivery_apps', 'revenue_ride_sharing'])
) feeds(feed, names)
