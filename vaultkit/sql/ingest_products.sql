-- Typed products: lines passing every type, width and NOT NULL rule; the lowest line_no per product_sku.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(product_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(product_id, '') AS BIGINT) END AS product_id,
        NULLIF(product_sku, '') AS product_sku,
        NULLIF(product_name, '') AS product_name,
        NULLIF(category, '') AS category,
        NULLIF(brand, '') AS brand,
        CASE WHEN regexp_full_match(NULLIF(price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(price, '') AS DECIMAL(18,2)) END AS price,
        NULLIF(currency, '') AS currency,
        CASE WHEN regexp_full_match(NULLIF(weight_grams, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(weight_grams, '') AS INTEGER) END AS weight_grams,
        CASE WHEN regexp_full_match(NULLIF(dimensions_length_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_length_cm, '') AS DECIMAL(18,2)) END AS dimensions_length_cm,
        CASE WHEN regexp_full_match(NULLIF(dimensions_width_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_width_cm, '') AS DECIMAL(18,2)) END AS dimensions_width_cm,
        CASE WHEN regexp_full_match(NULLIF(dimensions_height_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_height_cm, '') AS DECIMAL(18,2)) END AS dimensions_height_cm,
        CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_active,
        CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END AS effective_from,
        CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END AS effective_to,
        CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_current,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM order_service_products
    WHERE NULLIF(product_id, '') IS NOT NULL
      AND (NULLIF(product_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(product_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(product_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(product_sku, '') IS NOT NULL
      AND (NULLIF(product_sku, '') IS NULL OR length(NULLIF(product_sku, '')) <= 100)
      AND (NULLIF(product_name, '') IS NULL OR length(NULLIF(product_name, '')) <= 255)
      AND (NULLIF(category, '') IS NULL OR length(NULLIF(category, '')) <= 100)
      AND (NULLIF(brand, '') IS NULL OR length(NULLIF(brand, '')) <= 100)
      AND (NULLIF(price, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(price, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(price, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(currency, '') IS NULL OR length(NULLIF(currency, '')) <= 10)
      AND (NULLIF(weight_grams, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(weight_grams, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(weight_grams, '') AS INTEGER) END) IS NOT NULL)
      AND (NULLIF(dimensions_length_cm, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(dimensions_length_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_length_cm, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(dimensions_width_cm, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(dimensions_width_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_width_cm, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(dimensions_height_cm, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(dimensions_height_cm, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(dimensions_height_cm, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(is_active, '') IS NULL OR (CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(effective_from, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(effective_to, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(is_current, '') IS NULL OR (CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT product_id, product_sku, product_name, category, brand, price, currency, weight_grams, dimensions_length_cm, dimensions_width_cm, dimensions_height_cm, is_active, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY line_no) AS rn FROM accepted)
WHERE rn = 1
