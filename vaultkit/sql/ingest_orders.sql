-- Typed orders: lines passing every type, width and NOT NULL rule; the lowest line_no per order_external_id.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(order_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(order_id, '') AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(NULLIF(order_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(order_external_id, '')) END AS order_external_id,
        CASE WHEN regexp_full_match(NULLIF(user_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(user_external_id, '')) END AS user_external_id,
        NULLIF(order_number, '') AS order_number,
        CASE WHEN regexp_full_match(NULLIF(order_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(order_date, '') AS DATE) END AS order_date,
        NULLIF(status, '') AS status,
        CASE WHEN regexp_full_match(NULLIF(subtotal, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(subtotal, '') AS DECIMAL(18,2)) END AS subtotal,
        CASE WHEN regexp_full_match(NULLIF(tax_amount, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(tax_amount, '') AS DECIMAL(18,2)) END AS tax_amount,
        CASE WHEN regexp_full_match(NULLIF(shipping_cost, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(shipping_cost, '') AS DECIMAL(18,2)) END AS shipping_cost,
        CASE WHEN regexp_full_match(NULLIF(discount_amount, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(discount_amount, '') AS DECIMAL(18,2)) END AS discount_amount,
        NULLIF(currency, '') AS currency,
        CASE WHEN regexp_full_match(NULLIF(delivery_address_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(delivery_address_external_id, '')) END AS delivery_address_external_id,
        NULLIF(delivery_type, '') AS delivery_type,
        CASE WHEN regexp_full_match(NULLIF(expected_delivery_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(expected_delivery_date, '') AS DATE) END AS expected_delivery_date,
        CASE WHEN regexp_full_match(NULLIF(actual_delivery_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(actual_delivery_date, '') AS DATE) END AS actual_delivery_date,
        NULLIF(payment_method, '') AS payment_method,
        NULLIF(payment_status, '') AS payment_status,
        CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END AS effective_from,
        CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END AS effective_to,
        CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_current,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM order_service_orders
    WHERE NULLIF(order_id, '') IS NOT NULL
      AND (NULLIF(order_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(order_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(order_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(order_external_id, '') IS NOT NULL
      AND (NULLIF(order_external_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(order_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(order_external_id, '')) END) IS NOT NULL)
      AND NULLIF(user_external_id, '') IS NOT NULL
      AND (NULLIF(user_external_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(user_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(user_external_id, '')) END) IS NOT NULL)
      AND (NULLIF(order_number, '') IS NULL OR length(NULLIF(order_number, '')) <= 100)
      AND (NULLIF(order_date, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(order_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(order_date, '') AS DATE) END) IS NOT NULL)
      AND (NULLIF(status, '') IS NULL OR length(NULLIF(status, '')) <= 50)
      AND (NULLIF(subtotal, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(subtotal, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(subtotal, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(tax_amount, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(tax_amount, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(tax_amount, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(shipping_cost, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(shipping_cost, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(shipping_cost, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(discount_amount, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(discount_amount, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(discount_amount, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(currency, '') IS NULL OR length(NULLIF(currency, '')) <= 10)
      AND (NULLIF(delivery_address_external_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(delivery_address_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(delivery_address_external_id, '')) END) IS NOT NULL)
      AND (NULLIF(delivery_type, '') IS NULL OR length(NULLIF(delivery_type, '')) <= 50)
      AND (NULLIF(expected_delivery_date, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(expected_delivery_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(expected_delivery_date, '') AS DATE) END) IS NOT NULL)
      AND (NULLIF(actual_delivery_date, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(actual_delivery_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(actual_delivery_date, '') AS DATE) END) IS NOT NULL)
      AND (NULLIF(payment_method, '') IS NULL OR length(NULLIF(payment_method, '')) <= 50)
      AND (NULLIF(payment_status, '') IS NULL OR length(NULLIF(payment_status, '')) <= 50)
      AND (NULLIF(effective_from, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(effective_to, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(is_current, '') IS NULL OR (CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT order_id, order_external_id, user_external_id, order_number, order_date, status, subtotal, tax_amount, shipping_cost, discount_amount, currency, delivery_address_external_id, delivery_type, expected_delivery_date, actual_delivery_date, payment_method, payment_status, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY order_external_id ORDER BY line_no) AS rn FROM accepted)
WHERE rn = 1
