-- Current lines: newest version per row_index of the raw feed, typed.
-- Plain SQL over the table order_lines; used to check the Spark job.
SELECT
  row_index,
  order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime('20' || substr(order_date, 7, 2) || '-' || substr(order_date, 1, 2) || '-'
                         || substr(order_date, 4, 2), '%Y-%m-%d')::DATE END AS sale_date,
  status, fulfilment, sales_channel,
  ship_service_level AS service_level,
  style, sku, asin, category, size,
  CAST(coalesce(qty, 1) AS INTEGER) AS qty,
  coalesce(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(trim(amount) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END,
           0.00::DECIMAL(12,2)) AS amount,
  ship_city, ship_state, ship_postal_code, promotion_ids,
  coalesce(b2b = 'True', false) AS is_b2b,
  courier_status, courier_partner, return_reason, est_distance_km, ingested_at,
  ship_country
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY ingested_at DESC) = 1
