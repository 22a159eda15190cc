-- Typed order_items: every line passing every type, width and NOT NULL rule.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(order_item_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(order_item_id, '') AS BIGINT) END AS order_item_id,
        CASE WHEN regexp_full_match(NULLIF(order_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(order_external_id, '')) END AS order_external_id,
        NULLIF(product_sku, '') AS product_sku,
        CASE WHEN regexp_full_match(NULLIF(quantity, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(quantity, '') AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(NULLIF(unit_price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(unit_price, '') AS DECIMAL(18,2)) END AS unit_price,
        CASE WHEN regexp_full_match(NULLIF(total_price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(total_price, '') AS DECIMAL(18,2)) END AS total_price,
        NULLIF(product_name_snapshot, '') AS product_name_snapshot,
        NULLIF(product_category_snapshot, '') AS product_category_snapshot,
        NULLIF(product_brand_snapshot, '') AS product_brand_snapshot,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM order_service_order_items
    WHERE NULLIF(order_item_id, '') IS NOT NULL
      AND (NULLIF(order_item_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(order_item_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(order_item_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(order_external_id, '') IS NOT NULL
      AND (NULLIF(order_external_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(order_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(order_external_id, '')) END) IS NOT NULL)
      AND NULLIF(product_sku, '') IS NOT NULL
      AND (NULLIF(product_sku, '') IS NULL OR length(NULLIF(product_sku, '')) <= 100)
      AND (NULLIF(quantity, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(quantity, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(quantity, '') AS INTEGER) END) IS NOT NULL)
      AND (NULLIF(unit_price, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(unit_price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(unit_price, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(total_price, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(total_price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(total_price, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(product_name_snapshot, '') IS NULL OR length(NULLIF(product_name_snapshot, '')) <= 255)
      AND (NULLIF(product_category_snapshot, '') IS NULL OR length(NULLIF(product_category_snapshot, '')) <= 100)
      AND (NULLIF(product_brand_snapshot, '') IS NULL OR length(NULLIF(product_brand_snapshot, '')) <= 100)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT order_item_id, order_external_id, product_sku, quantity, unit_price, total_price, product_name_snapshot, product_category_snapshot, product_brand_snapshot, created_at, updated_at, created_by, updated_by
FROM accepted
