-- DuckDB reference for the typed current orders, written with flat SQL.
-- Views expected: json_orders, shop_orders, vat_rates, ledger_history.
-- Each query file continues this WITH list.
WITH deliveries AS (
  SELECT DISTINCT order_id, synced_at, customer_id, raw_json FROM json_orders
),
docs AS (
  SELECT order_id, synced_at, customer_id, raw_json,
         CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
  FROM deliveries
),
checked AS (
  SELECT *,
    CASE
      WHEN raw_json IS NULL THEN 'null_document'
      WHEN doc IS NULL THEN 'not_json_object'
      WHEN len(list_filter(
             [json_extract(doc, '$.subtotal_price_set.presentment_money.amount'),
              json_extract(doc, '$.total_tax_set.presentment_money.amount')]
             || json_extract(doc, '$.tax_lines[*].rate')
             || json_extract(doc, '$.shipping_lines[*].price_set.presentment_money.amount')
             || json_extract(doc, '$.shipping_lines[*].discounted_price_set.presentment_money.amount')
             || json_extract(doc, '$.shipping_lines[*].discount_allocations[*].amount_set.presentment_money.amount')
             || json_extract(doc, '$.refunds[*].transactions[*].amount')
             || json_extract(doc, '$.refunds[*].refund_line_items[*].total_tax_set.presentment_money.amount'),
             lambda v: NOT (v IS NULL
                       OR json_type(v) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                       OR (json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '-?[0-9]+(\.[0-9]+)?'))))) > 0
        THEN 'bad_number'
      WHEN len(list_filter(
             [json_extract(doc, '$.created_at')] || json_extract(doc, '$.refunds[*].created_at'),
             lambda v: NOT (v IS NULL
                       OR json_type(v) = 'NULL'
                       OR (json_type(v) = 'VARCHAR'
                           AND regexp_full_match(v ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
                           AND try_cast(regexp_replace(v ->> '$', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)))) > 0
        THEN 'bad_timestamp'
    END AS reason
  FROM docs
),
newest AS (
  SELECT order_id, max(synced_at) AS newest FROM json_orders GROUP BY order_id
),
current_rows AS (
  SELECT c.* FROM checked c JOIN newest n ON c.order_id = n.order_id AND c.synced_at = n.newest
),
orders AS (
  SELECT
    order_id, synced_at, customer_id, doc,
    doc ->> '$.name' AS order_name,
    doc ->> '$.created_at' AS created_text,
    CAST(regexp_replace(doc ->> '$.created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
    doc ->> '$.currency' AS currency,
    doc ->> '$.presentment_currency' AS presentment_currency,
    coalesce(doc ->> '$.presentment_currency', doc ->> '$.currency') AS payment_currency,
    doc ->> '$.shipping_address.country_code' AS country_code,
    doc ->> '$.shipping_address.province_code' AS province_code,
    doc ->> '$.shipping_address.zip' AS zip,
    doc ->> '$.tags' AS tags,
    CAST(doc -> '$.payment_gateway_names' AS VARCHAR[]) AS payment_gateway_names,
    doc ->> '$.note' AS note,
    doc ->> '$.order.note' AS nested_note,
    CAST(doc ->> '$.subtotal_price_set.presentment_money.amount' AS DECIMAL(18,4)) AS subtotal,
    CAST(doc ->> '$.total_tax_set.presentment_money.amount' AS DECIMAL(18,4)) AS total_tax,
    coalesce(CAST(doc ->> '$.tax_lines[0].rate' AS DECIMAL(9,6)), 0) AS tax_rate
  FROM current_rows
  WHERE reason IS NULL
),
shipping_lines AS (
  SELECT order_id, pos, sl
  FROM (SELECT order_id, unnest(l) AS sl, generate_subscripts(l, 1) AS pos
        FROM (SELECT order_id, json_extract(doc, '$.shipping_lines[*]') AS l FROM orders))
),
allocations AS (
  SELECT order_id, pos, sum(CAST(da ->> '$.amount_set.presentment_money.amount' AS DECIMAL(18,4))) AS allocated
  FROM (SELECT order_id, pos, unnest(json_extract(sl, '$.discount_allocations[*]')) AS da FROM shipping_lines)
  GROUP BY order_id, pos
),
line_values AS (
  SELECT s.order_id,
         coalesce(CAST(s.sl ->> '$.discounted_price_set.presentment_money.amount' AS DECIMAL(18,4)),
                  CAST(s.sl ->> '$.price_set.presentment_money.amount' AS DECIMAL(18,4)) - coalesce(a.allocated, 0)) AS v
  FROM shipping_lines s LEFT JOIN allocations a ON a.order_id = s.order_id AND a.pos = s.pos
),
shipping AS (
  SELECT order_id, sum(v) AS shipping FROM line_values GROUP BY order_id
),
amounts AS (
  SELECT o.*,
         strftime(o.created_at, '%Y%m') AS order_month,
         strftime(o.created_at, '%d/%m/%Y') AS order_date,
         CAST(coalesce(s.shipping, 0) AS DECIMAL(18,4)) AS shipping,
         CAST(o.subtotal + coalesce(s.shipping, 0)
              + CASE WHEN o.country_code = 'US' THEN coalesce(o.total_tax, 0) ELSE 0 END AS DECIMAL(18,4)) AS gross,
         CAST(o.subtotal + coalesce(s.shipping, 0)
              + CASE WHEN o.country_code = 'US' THEN coalesce(o.total_tax, 0) ELSE 0 END
              - coalesce(o.total_tax, 0) AS DECIMAL(18,4)) AS net
  FROM orders o LEFT JOIN shipping s ON s.order_id = o.order_id
),
refunds AS (
  SELECT order_id, payment_currency, order_month, r, pos - 1 AS refund_pos,
         r ->> '$.id' AS refund_id,
         CAST(regexp_replace(r ->> '$.created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS refund_at
  FROM (SELECT order_id, payment_currency, order_month, unnest(l) AS r, generate_subscripts(l, 1) AS pos
        FROM (SELECT order_id, payment_currency, order_month, json_extract(doc, '$.refunds[*]') AS l FROM amounts))
),
transactions AS (
  SELECT order_id, order_month, refund_pos, refund_id, refund_at, payment_currency, pos - 1 AS tx_pos,
         t ->> '$.id' AS transaction_id, t ->> '$.currency' AS tx_currency,
         CAST(t ->> '$.amount' AS DECIMAL(18,4)) AS amount
  FROM (SELECT order_id, order_month, refund_pos, refund_id, refund_at, payment_currency,
               unnest(l) AS t, generate_subscripts(l, 1) AS pos
        FROM (SELECT *, json_extract(r, '$.transactions[*]') AS l FROM refunds))
),
refund_lines AS (
  SELECT order_id, refund_pos, refund_id, refund_at, pos - 1 AS line_pos,
         CAST(li ->> '$.total_tax_set.presentment_money.amount' AS DECIMAL(18,4)) AS line_tax
  FROM (SELECT order_id, refund_pos, refund_id, refund_at, unnest(l) AS li, generate_subscripts(l, 1) AS pos
        FROM (SELECT *, json_extract(r, '$.refund_line_items[*]') AS l FROM refunds))
),
refund_totals AS (
  SELECT f.order_id, f.refund_pos,
         CAST(coalesce((SELECT sum(t.amount) FROM transactions t
                        WHERE t.order_id = f.order_id AND t.refund_pos = f.refund_pos
                          AND t.tx_currency = f.payment_currency), 0) AS DECIMAL(18,4)) AS refund_amount,
         CAST(coalesce((SELECT sum(l.line_tax) FROM refund_lines l
                        WHERE l.order_id = f.order_id AND l.refund_pos = f.refund_pos), 0) AS DECIMAL(18,4)) AS refund_tax
  FROM refunds f
)
