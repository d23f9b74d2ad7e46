-- uses: valid_lines
SELECT ticket_id, store_code, territory_code, city_code, trxn_time, month_key, day_of_week,
       time_of_day, item_id, sub_id, dept_code, left(itmdpcd || itmitmcd, 4) AS family_code,
       member_card, selling_price, sales_qty, coupon_disc, promo_disc, mpsp_disc, ext_amt,
       sales_amt, itmlbrand AS item_brand, itmebrand, itmldesc, price, date_key
FROM valid_lines LEFT JOIN item_master ON itmitmid = item_id
WHERE year_key = '2018'
