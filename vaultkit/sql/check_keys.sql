-- Extract lines whose business key is NULL, or shared with another line of the same extract.
-- Keys are cleaned as on ingest: empty text is NULL, UUID keys are lower-cased, nothing is trimmed.
WITH k AS (
SELECT 'user_service_users' AS table_name, line_no, lower(NULLIF(user_external_id, '')) AS business_key FROM user_service_users
UNION ALL
SELECT 'user_service_user_addresses' AS table_name, line_no, lower(NULLIF(address_external_id, '')) AS business_key FROM user_service_user_addresses
UNION ALL
SELECT 'order_service_products' AS table_name, line_no, NULLIF(product_sku, '') AS business_key FROM order_service_products
UNION ALL
SELECT 'order_service_orders' AS table_name, line_no, lower(NULLIF(order_external_id, '')) AS business_key FROM order_service_orders
UNION ALL
SELECT 'logistics_service_warehouses' AS table_name, line_no, NULLIF(warehouse_code, '') AS business_key FROM logistics_service_warehouses
UNION ALL
SELECT 'logistics_service_pickup_points' AS table_name, line_no, NULLIF(pickup_point_code, '') AS business_key FROM logistics_service_pickup_points
UNION ALL
SELECT 'logistics_service_shipments' AS table_name, line_no, lower(NULLIF(shipment_external_id, '')) AS business_key FROM logistics_service_shipments
), dup AS (
    SELECT table_name, business_key FROM k WHERE business_key IS NOT NULL
    GROUP BY table_name, business_key HAVING count(*) > 1
)
SELECT table_name, line_no, NULL::VARCHAR AS business_key, 'null_key' AS violation FROM k WHERE business_key IS NULL
UNION ALL
SELECT k.table_name, k.line_no, k.business_key, 'duplicate_key' FROM k JOIN dup USING (table_name, business_key)
