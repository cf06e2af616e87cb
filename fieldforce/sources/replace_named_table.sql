-- A named-table round trip returns the catalogue unchanged.
SELECT product_id, product_name, therapeutic_area, list_price_usd FROM products
