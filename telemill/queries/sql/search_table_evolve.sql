-- uses: result_rows, result_cells
SELECT page.window_start AS starttimestamp, page.window_end AS endtimestamp,
       max(as_text) FILTER (label = 'basket.id') AS basket_id,
       max(as_timestamp) FILTER (label = 'eventTimestamp') AS eventtimestamp,
       max(as_long) FILTER (label = 'quantity') AS quantity,
       max(as_double) FILTER (label = 'amount') AS amount,
       max(as_text) FILTER (label = 'order') AS order_c,
       max(as_boolean) FILTER (label = 'giftWrap') AS giftwrap,
       max(as_text) FILTER (label = 'coupon code') AS couponcode
FROM result_rows page LEFT JOIN (FROM result_cells WHERE first_of_label) USING (page_id, row_no)
WHERE page.search_name = 'Basket Details'
GROUP BY page_id, row_no, 1, 2
