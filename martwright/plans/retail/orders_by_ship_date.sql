-- The position of each shipment by day, in both directions.
WITH shipments AS (
    SELECT DISTINCT order_id,
        CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END AS ship_day
    FROM retail_rows
    WHERE order_id IS NOT NULL
)
SELECT order_id, ship_day,
    row_number() OVER (ORDER BY ship_day ASC NULLS LAST, order_id) AS position_asc,
    row_number() OVER (ORDER BY ship_day DESC NULLS LAST, order_id) AS position_desc
FROM shipments
