-- Doctors detailed per known product and how many of them prescribe it.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count, received_at
    FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
priced AS (
    SELECT c.hcp_id, c.product_id, c.month, c.rx_count, p.list_price_usd,
           c.rx_count * p.list_price_usd AS revenue_usd, p.product_name, p.therapeutic_area
    FROM current_rx c JOIN products p ON c.product_id = p.product_id
),
detailed AS (SELECT DISTINCT product_discussed AS product_id, hcp_id FROM calls
             WHERE product_discussed IN (SELECT product_id FROM products)),
prescribing AS (SELECT DISTINCT product_id, hcp_id FROM current_rx WHERE rx_count > 0),
c AS (
    SELECT d.product_id, count(*) AS detailed_doctors, count(p.hcp_id) AS converted_doctors
    FROM detailed d LEFT JOIN prescribing p ON d.product_id = p.product_id AND d.hcp_id = p.hcp_id
    GROUP BY d.product_id
)
SELECT product_id, detailed_doctors, converted_doctors,
       ((converted_doctors::HUGEINT * 20000 + detailed_doctors) // (2 * detailed_doctors))::DOUBLE / 100 AS conversion_pct
FROM c
