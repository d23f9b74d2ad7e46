-- The till lines that count, whatever their date.
SELECT *,
       CAST(dayofweek(trxn_time) + 1 AS INTEGER) AS day_of_week,
       strftime(trxn_time, '%H:%M:%S') AS time_of_day,
       CAST(sales_amt AS DOUBLE) / CAST(sales_qty AS DOUBLE) AS price
FROM till_lines
WHERE member_account IS NOT NULL AND member_card IS NOT NULL AND bp_flag IS NULL
  AND sales_qty > 0 AND dept_code <> '22' AND pos_group <> 9
