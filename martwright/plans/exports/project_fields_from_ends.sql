-- Raw keys from the start and raw measures from the end of each retail line.
SELECT line_no, f[2] AS order_id, f[3] AS order_date, f[-4] AS sales, f[-3] AS quantity,
    f[-1] AS profit
FROM (SELECT *, string_split(line_text, ',') AS f FROM export_lines)
WHERE file_name = 'retail.csv' AND len(f) >= 21 AND f[2] <> 'Order ID'
