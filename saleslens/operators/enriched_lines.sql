-- Enriched lines from the view current_lines and the rate tables, in plain SQL.
-- Used to check the Spark enrichment; money is exact decimal, rounding half up.
WITH
rated AS (
  SELECT l.*,
    CAST(CASE WHEN x.category IS NOT NULL THEN x.margin ELSE d.margin END AS DECIMAL(12,6)) AS r_margin,
    CAST(CASE WHEN x.category IS NOT NULL THEN x.weight_kg ELSE d.weight_kg END AS DECIMAL(12,6)) AS r_weight,
    CAST(CASE WHEN x.category IS NOT NULL THEN x.commission ELSE d.commission END AS DECIMAL(12,6)) AS r_commission,
    CAST(CASE WHEN x.category IS NOT NULL THEN x.return_rate ELSE d.return_rate END AS DECIMAL(12,6)) AS r_return,
    CAST(CASE WHEN x.category IS NOT NULL THEN x.packaging_per_unit ELSE d.packaging_per_unit END AS DECIMAL(12,6)) AS r_pack,
    coalesce(t.tier, 'tier3') AS warehouse_zone
  FROM current_lines l
  LEFT JOIN category_rates x ON x.category = l.category
  LEFT JOIN (SELECT * FROM category_rates WHERE category = 'default') d ON true
  LEFT JOIN state_tiers t ON t.state = upper(trim(l.ship_state))
),
logi AS (
  SELECT *,
    round(r_weight * greatest(qty, 1)
          * (CASE fulfilment WHEN 'Platform' THEN 55 WHEN 'Merchant' THEN 70 ELSE 60 END)
          * (1 + CASE warehouse_zone WHEN 'tier1' THEN 0.00 WHEN 'tier2' THEN 0.08 ELSE 0.18 END), 2) AS ship_d,
    round(0.005 * amount, 2) AS ins_d,
    CASE WHEN lower(service_level) = 'expedited'
         THEN greatest((CASE warehouse_zone WHEN 'tier1' THEN 3 WHEN 'tier2' THEN 5 ELSE 8 END) - 1, 1)
         ELSE (CASE warehouse_zone WHEN 'tier1' THEN 3 WHEN 'tier2' THEN 5 ELSE 8 END) END AS expected_delivery_days,
    round(least((CASE warehouse_zone WHEN 'tier1' THEN 0.05 WHEN 'tier2' THEN 0.10 ELSE 0.20 END)
                + least((qty - 1) * 0.02, 0.10)
                + (CASE WHEN courier_partner = 'Platform Logistics' THEN 0.00 ELSE 0.05 END), 0.60), 4) AS delay_d,
    CASE WHEN length(trim(promotion_ids)) > 5 THEN 1 ELSE 0 END AS promo,
    'C' || upper(substr(sha1(coalesce(upper(ship_city), 'NAN') || '|' || coalesce(upper(ship_state), 'NAN')
          || '|' || upper(substr(style, 1, 3)) || '|' || CASE WHEN is_b2b THEN 'B2B' ELSE 'B2C' END), 1, 9)) AS customer_id,
    (NOT coalesce(starts_with(status, 'Cancelled'), false)) AND (NOT coalesce(contains(status, 'Return'), false)) AS valid,
    coalesce(contains(status, 'Return'), false) AS returned,
    coalesce(starts_with(status, 'Cancelled'), false) AS cancelled
  FROM rated
),
span AS (
  SELECT greatest(date_diff('day', min(sale_date), max(sale_date)), 1) AS days, max(sale_date) AS last_sale
  FROM current_lines
),
cust AS (
  SELECT customer_id, count(*) AS freq, sum(amount) AS amt_sum FROM logi GROUP BY customer_id
),
totals AS (
  SELECT (SELECT max(freq) FROM cust) AS maxfreq,
         CASE WHEN max(amount) > 0 THEN max(amount)::DOUBLE ELSE 1.0 END AS maxamt
  FROM logi
),
skus AS (
  SELECT sku,
    coalesce(sum(qty) FILTER (WHERE valid), 0) AS total_sold,
    count(*) FILTER (WHERE valid) AS order_count,
    coalesce(stddev_samp(qty) FILTER (WHERE valid), 0) AS std_qty,
    min(sale_date) FILTER (WHERE valid) AS first_valid_sale,
    sum(amount) FILTER (WHERE valid) AS valid_rev
  FROM logi GROUP BY sku
),
sku2 AS (
  SELECT s.*, span.days, span.last_sale,
    s.total_sold / span.days AS d,
    s.std_qty / sqrt(span.days + 1) AS sd
  FROM skus s, span
),
abc AS (
  SELECT sku,
    CASE WHEN cum / tot <= 0.70 THEN 'A' WHEN cum / tot <= 0.90 THEN 'B' ELSE 'C' END AS abc_class
  FROM (SELECT sku, sum(valid_rev) OVER (ORDER BY valid_rev DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS cum,
               sum(valid_rev) OVER ()::DOUBLE AS tot
        FROM skus WHERE order_count > 0)
),
weekly AS (
  SELECT sku, date_trunc('week', sale_date) AS wk, sum(qty) AS w
  FROM logi WHERE valid AND sale_date IS NOT NULL GROUP BY sku, wk
),
xyz AS (
  SELECT sku,
    CASE WHEN s1 <= 0 THEN 'X' WHEN n < 2 THEN 'Z'
         WHEN n * (n * s2 - s1 * s1) <= 0.09 * (n - 1) * s1 * s1 THEN 'X'
         WHEN n * (n * s2 - s1 * s1) <= 0.36 * (n - 1) * s1 * s1 THEN 'Y'
         ELSE 'Z' END AS xyz_class
  FROM (SELECT sku, count(*)::HUGEINT AS n, sum(w)::HUGEINT AS s1, sum(w * w)::HUGEINT AS s2
        FROM weekly GROUP BY sku)
),
prof AS (
  SELECT s.*,
    round(greatest(1.65 * sd * sqrt(7), 1)) AS safety_stock,
    round(greatest(30 * d, 1)) AS reorder_quantity,
    coalesce(a.abc_class, 'C') AS abc_class,
    coalesce(x.xyz_class, 'Z') AS xyz_class,
    coalesce(date_diff('day', s.first_valid_sale, s.last_sale), 0) AS age
  FROM sku2 s LEFT JOIN abc a USING (sku) LEFT JOIN xyz x USING (sku)
),
cum AS (
  SELECT row_index,
    sum(qty) OVER (PARTITION BY sku ORDER BY sale_date ASC NULLS LAST
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_qty
  FROM logi
),
step AS (
  SELECT l.*, c.freq, c.amt_sum, g.maxfreq, g.maxamt,
    p.total_sold, p.d, p.sd, p.days, p.first_valid_sale, p.safety_stock, p.reorder_quantity,
    p.abc_class, p.xyz_class,
    CASE WHEN p.age <= 30 THEN 'Introduction' WHEN p.age <= 90 THEN 'Growth'
         WHEN p.age <= 180 THEN 'Maturity' ELSE 'Decline' END AS lifecycle_stage,
    CASE WHEN p.d >= 3 THEN 'Fast' WHEN p.d >= 0.5 THEN 'Medium' ELSE 'Slow' END AS velocity_class,
    cu.cum_qty,
    CASE WHEN c.freq > 1 THEN 1 ELSE 0 END AS repeat_customer_flag,
    CASE WHEN c.freq >= 5 THEN 'Champion' WHEN c.freq >= 3 THEN 'Loyal'
         WHEN c.freq >= 2 THEN 'Potential_Loyal' ELSE 'At_Risk' END AS customer_segment,
    round(0.06 * l.ship_d, 2) AS fuel_d,
    round(l.amount * l.r_margin - l.r_pack * l.qty - l.ship_d, 2) AS cm_d
  FROM logi l
  JOIN cust c USING (customer_id)
  JOIN prof p USING (sku)
  JOIN cum cu USING (row_index)
  CROSS JOIN totals g
),
step2 AS (
  SELECT *,
    CAST(round((least(greatest(40 * repeat_customer_flag + 30 * freq / maxfreq + 20 * amount::DOUBLE / maxamt
                + 10 * promo, 0), 100))::DECIMAL(38,10), 1) AS DOUBLE) AS loyalty_score,
    CASE WHEN is_b2b THEN 'Enterprise_Sales'
         WHEN coalesce(contains(promotion_ids, 'PLCC'), false) THEN 'Credit_Card_Offer'
         WHEN promo = 1 THEN 'Promotional_Campaign'
         WHEN fulfilment = 'Platform' THEN 'Organic_Search'
         ELSE 'Social_or_Direct' END AS acquisition_channel,
    round(amt_sum * CASE customer_segment WHEN 'Champion' THEN 4.5 WHEN 'Loyal' THEN 3.0
                    WHEN 'Potential_Loyal' THEN 2.0 ELSE 1.2 END, 2) AS clv_d,
    round((CASE WHEN is_b2b THEN 320 ELSE 180 END) * (1 + 0.25 * promo + 0.30 * (1 - repeat_customer_flag)), 2) AS cac_d,
    round(7 * d + safety_stock) AS reorder_point,
    greatest(0, 3 * reorder_quantity - cum_qty) AS inventory_available,
    round(least(greatest(
        (CASE WHEN sale_date IS NULL OR first_valid_sale IS NULL THEN 1
              ELSE greatest(1, date_diff('day', first_valid_sale, sale_date)) END) / (5 * (d + 0.01)), 1), 365)) AS inventory_age_days,
    CAST(round((total_sold / greatest(1, reorder_quantity / 2) * 365 / days)::DECIMAL(38,10), 2) AS DOUBLE) AS inventory_turnover,
    trim(coalesce(promotion_ids, '')) AS p
  FROM step
),
step3 AS (
  SELECT *,
    CASE WHEN inventory_age_days > 90 AND d < 0.5 THEN 1 ELSE 0 END AS dead_stock_flag,
    (inventory_available - 7 * d) / (greatest(0.01, sd * sqrt(7)) * sqrt(2)) AS zx,
    CASE WHEN returned THEN 1.0000
         ELSE round(least(greatest(r_return + 0.04 * promo - 0.05 * (CASE WHEN is_b2b THEN 1 ELSE 0 END)
                     + 0.02 * (CASE WHEN amount > 1000 THEN 1 ELSE 0 END) + 0.03 * repeat_customer_flag
                     - 0.02 * (CASE WHEN fulfilment = 'Platform' THEN 1 ELSE 0 END), 0.01), 0.60), 4) END AS retp_d,
    CASE WHEN length(p) < 5 THEN 'Organic' WHEN contains(p, 'PLCC') THEN 'Platform_PLCC_Financing'
         WHEN contains(upper(p), 'FLASH') THEN 'Flash_Sale_Campaign' WHEN contains(upper(p), 'LOYAL') THEN 'Loyalty_Program'
         ELSE 'Seasonal_Promotion' END AS campaign_name,
    CASE WHEN length(p) < 5 THEN 'Organic' WHEN contains(p, 'PLCC') THEN 'PLCC_Financing'
         WHEN contains(upper(p), 'FLASH') THEN 'Flash_Sale' WHEN contains(upper(p), 'LOYAL') THEN 'Loyalty'
         ELSE 'Seasonal' END AS campaign_type
  FROM step2
),
step4 AS (
  SELECT *,
    abs(zx) AS az, 1.0 / (1.0 + 0.5 * abs(zx)) AS tt,
    round(CASE WHEN returned THEN amount WHEN cancelled THEN 0 ELSE retp_d * amount END, 2) AS refund_d,
    CASE WHEN campaign_type = 'Organic' THEN 0.00 ELSE round(0.06 * amount, 2) END AS disc_d,
    CASE WHEN campaign_type = 'Organic' THEN 0.00 ELSE round(0.40 * amount, 2) END AS attr_d,
    round((CASE WHEN is_b2b THEN 320 ELSE 180 END) * (CASE campaign_type WHEN 'PLCC_Financing' THEN 0.40
           WHEN 'Flash_Sale' THEN 0.80 WHEN 'Seasonal' THEN 0.65 WHEN 'Loyalty' THEN 0.50 ELSE 0.00 END), 2) AS mac_d,
    round(amount * (1 - r_margin), 2) AS cogs_d,
    round(r_pack * greatest(qty, 1), 2) AS pack_d,
    22 * greatest(qty, 1) AS handling_d,
    round(amount * r_commission, 2) AS comm_d,
    round(0.018 * amount, 2) AS gateway_d,
    CASE WHEN returned THEN round(0.5 * ship_d, 2) ELSE 0.00 END AS revlog_d,
    CASE WHEN cancelled THEN 15.00 ELSE 0.00 END AS cancel_d
  FROM step3
),
step5 AS (
  SELECT *,
    tt * exp(-az * az - 1.26551223 + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 + tt * (-0.18628806
      + tt * (0.27886807 + tt * (-1.13520398 + tt * (1.48851587 + tt * (-0.82215223 + tt * 0.17087277))))))))) AS erfc_tail,
    CASE WHEN returned THEN round(0.12 * refund_d, 2) ELSE 0.00 END AS refurb_d,
    CASE WHEN dead_stock_flag = 1 THEN round(0.04 * amount * (1 - r_margin), 2) ELSE 0.00 END AS disposal_d,
    round(0.02 * refund_d, 2) AS proc_d,
    round(mac_d + disc_d, 2) AS ccost_d,
    round(amount - cogs_d, 2) AS gross_d,
    round(cogs_d * 0.015 * 1.5, 2) AS hold_d
  FROM step4
),
step6 AS (
  SELECT *,
    round(amount - cogs_d - pack_d - ship_d - fuel_d - ins_d - comm_d - gateway_d - mac_d - refund_d
          - refurb_d - proc_d - revlog_d - handling_d - hold_d - cancel_d, 2) AS net_d
  FROM step5
),
bestcm AS (SELECT max(greatest(cm_d, 0))::DOUBLE AS best_cm FROM step6)
SELECT
  row_index, order_id, sale_date, status, fulfilment, sales_channel, service_level, style, sku, asin,
  category, size, qty, amount, ship_city, ship_state, ship_postal_code, promotion_ids, is_b2b,
  courier_status, courier_partner, return_reason, est_distance_km, ingested_at, ship_country,
  warehouse_zone, ship_d::DOUBLE AS shipping_cost, fuel_d::DOUBLE AS fuel_surcharge,
  ins_d::DOUBLE AS shipping_insurance, expected_delivery_days::INTEGER AS expected_delivery_days,
  delay_d::DOUBLE AS delay_probability,
  customer_id, repeat_customer_flag, customer_segment, loyalty_score, acquisition_channel,
  clv_d::DOUBLE AS estimated_clv, cac_d::DOUBLE AS estimated_cac,
  safety_stock::BIGINT AS safety_stock, reorder_point::BIGINT AS reorder_point,
  reorder_quantity::BIGINT AS reorder_quantity, inventory_available::BIGINT AS inventory_available,
  inventory_age_days::INTEGER AS inventory_age_days, inventory_turnover, dead_stock_flag,
  CAST(round((0.5 * CASE WHEN zx >= 0 THEN erfc_tail ELSE 2 - erfc_tail END)::DECIMAL(38,10), 4) AS DOUBLE) AS stockout_probability,
  retp_d::DOUBLE AS return_probability, refund_d::DOUBLE AS refund_amount, refurb_d::DOUBLE AS refurbishment_cost,
  disposal_d::DOUBLE AS disposal_cost, proc_d::DOUBLE AS refund_processing_cost,
  campaign_name, campaign_type, disc_d::DOUBLE AS discount_cost, attr_d::DOUBLE AS attributed_revenue,
  mac_d::DOUBLE AS marketing_attribution_cost, ccost_d::DOUBLE AS campaign_cost,
  CASE WHEN ccost_d = 0 THEN 1.0 ELSE CAST(round((attr_d::DOUBLE / ccost_d::DOUBLE)::DECIMAL(38,10), 3) AS DOUBLE) END AS campaign_roi,
  lifecycle_stage, velocity_class, abc_class, xyz_class, cm_d::DOUBLE AS contribution_margin,
  CAST(round((least(greatest(40 * greatest(cm_d::DOUBLE, 0) / greatest(b.best_cm, 1)
      + (CASE abc_class WHEN 'A' THEN 30 WHEN 'B' THEN 20 ELSE 10 END)
      + (CASE velocity_class WHEN 'Fast' THEN 20 WHEN 'Medium' THEN 13 ELSE 5 END)
      + (CASE lifecycle_stage WHEN 'Growth' THEN 10 WHEN 'Maturity' THEN 8 WHEN 'Introduction' THEN 5 ELSE 2 END), 0), 100))::DECIMAL(38,10), 1) AS DOUBLE)
    AS product_profitability_score,
  CAST((CASE velocity_class WHEN 'Slow' THEN 50 WHEN 'Medium' THEN 20 ELSE 0 END)
     + (CASE abc_class WHEN 'C' THEN 30 WHEN 'B' THEN 15 ELSE 0 END)
     + (CASE lifecycle_stage WHEN 'Decline' THEN 20 WHEN 'Maturity' THEN 5 ELSE 0 END) AS DOUBLE) AS dead_stock_score,
  cogs_d::DOUBLE AS cogs, gross_d::DOUBLE AS gross_profit,
  CASE WHEN amount = 0 THEN 0.0 ELSE CAST(round(100 * gross_d / amount, 2) AS DOUBLE) END AS gross_margin_pct,
  pack_d::DOUBLE AS packaging_cost, handling_d::DOUBLE AS warehouse_handling_cost, hold_d::DOUBLE AS inventory_holding_cost,
  comm_d::DOUBLE AS platform_commission, gateway_d::DOUBLE AS payment_gateway_fee,
  revlog_d::DOUBLE AS reverse_logistics_cost, cancel_d::DOUBLE AS cancellation_cost,
  net_d::DOUBLE AS net_profit,
  CASE WHEN amount = 0 THEN 0.0 ELSE CAST(round(100 * net_d / amount, 2) AS DOUBLE) END AS profit_margin_pct,
  round(gross_d - net_d, 2)::DOUBLE AS profit_leakage
FROM step6 CROSS JOIN bestcm b
