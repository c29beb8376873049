WITH lists AS (
  SELECT merchant_id, resource, page, CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.' || resource) END AS JSON[]) AS list FROM payment_pages
), records AS (
  SELECT merchant_id, resource, page, unnest(list) AS r, generate_subscripts(list, 1) AS place FROM lists
), latest AS (
  SELECT merchant_id, resource, r->>'$.id' AS id, r->>'$.status' AS status, r->>'$.payment_id' AS payment_id,
    CAST(date_trunc('month', CAST(r->>'$.created_at' AS TIMESTAMPTZ)) AS DATE) AS month,
    r->>'$.amount_money.currency' AS currency, CAST(r->>'$.amount_money.amount' AS BIGINT) AS amount
  FROM records
  QUALIFY row_number() OVER (PARTITION BY merchant_id, resource, r->>'$.id' ORDER BY CAST(r->>'$.updated_at' AS TIMESTAMPTZ) DESC, page DESC, place DESC) = 1
)
SELECT merchant_id, month, currency,
  count(*) FILTER (resource = 'payments') AS payments, CAST(coalesce(sum(amount) FILTER (resource = 'payments'), 0) AS BIGINT) AS gross,
  count(*) FILTER (resource = 'refunds') AS refunds, CAST(coalesce(sum(amount) FILTER (resource = 'refunds'), 0) AS BIGINT) AS refunded,
  count(*) FILTER (resource = 'refunds' AND NOT EXISTS (
    SELECT 1 FROM latest p WHERE p.resource = 'payments' AND p.merchant_id = l.merchant_id AND p.id = l.payment_id)) AS unmatched_refunds,
  gross - refunded AS net
FROM latest l WHERE status = 'COMPLETED' GROUP BY merchant_id, month, currency
