WITH daily AS (
    SELECT meal, device_name, event_point_name,
           try(make_date(year(period), month(period), day)) AS date, max(price) AS price
    FROM {load_tariffs}
    WHERE date IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY meal, device_name, event_point_name ORDER BY date)
              - row_number() OVER (PARTITION BY meal, device_name, event_point_name, price
                                   ORDER BY date) AS run
    FROM daily
)
SELECT meal, device_name, event_point_name, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY meal, device_name, event_point_name ORDER BY min(date))
           - 1 AS valid_to,
       price, count(*) AS days
FROM runs
GROUP BY meal, device_name, event_point_name, price, run
