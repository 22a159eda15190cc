-- Typed warehouses: lines passing every type, width and NOT NULL rule; the lowest line_no per warehouse_code.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(warehouse_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(warehouse_id, '') AS BIGINT) END AS warehouse_id,
        NULLIF(warehouse_code, '') AS warehouse_code,
        NULLIF(warehouse_name, '') AS warehouse_name,
        NULLIF(warehouse_type, '') AS warehouse_type,
        NULLIF(country, '') AS country,
        NULLIF(region, '') AS region,
        NULLIF(city, '') AS city,
        NULLIF(street_address, '') AS street_address,
        NULLIF(postal_code, '') AS postal_code,
        CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_active,
        CASE WHEN regexp_full_match(NULLIF(max_capacity_cubic_meters, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(max_capacity_cubic_meters, '') AS DECIMAL(18,2)) END AS max_capacity_cubic_meters,
        NULLIF(operating_hours, '') AS operating_hours,
        NULLIF(contact_phone, '') AS contact_phone,
        NULLIF(manager_name, '') AS manager_name,
        CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END AS effective_from,
        CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END AS effective_to,
        CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_current,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM logistics_service_warehouses
    WHERE NULLIF(warehouse_id, '') IS NOT NULL
      AND (NULLIF(warehouse_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(warehouse_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(warehouse_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(warehouse_code, '') IS NOT NULL
      AND (NULLIF(warehouse_code, '') IS NULL OR length(NULLIF(warehouse_code, '')) <= 100)
      AND (NULLIF(warehouse_name, '') IS NULL OR length(NULLIF(warehouse_name, '')) <= 255)
      AND (NULLIF(warehouse_type, '') IS NULL OR length(NULLIF(warehouse_type, '')) <= 50)
      AND (NULLIF(country, '') IS NULL OR length(NULLIF(country, '')) <= 100)
      AND (NULLIF(region, '') IS NULL OR length(NULLIF(region, '')) <= 100)
      AND (NULLIF(city, '') IS NULL OR length(NULLIF(city, '')) <= 100)
      AND (NULLIF(street_address, '') IS NULL OR length(NULLIF(street_address, '')) <= 255)
      AND (NULLIF(postal_code, '') IS NULL OR length(NULLIF(postal_code, '')) <= 20)
      AND (NULLIF(is_active, '') IS NULL OR (CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(max_capacity_cubic_meters, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(max_capacity_cubic_meters, ''), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(NULLIF(max_capacity_cubic_meters, '') AS DECIMAL(18,2)) END) IS NOT NULL)
      AND (NULLIF(operating_hours, '') IS NULL OR length(NULLIF(operating_hours, '')) <= 255)
      AND (NULLIF(contact_phone, '') IS NULL OR length(NULLIF(contact_phone, '')) <= 50)
      AND (NULLIF(manager_name, '') IS NULL OR length(NULLIF(manager_name, '')) <= 255)
      AND (NULLIF(effective_from, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(effective_to, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(is_current, '') IS NULL OR (CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT warehouse_id, warehouse_code, warehouse_name, warehouse_type, country, region, city, street_address, postal_code, is_active, max_capacity_cubic_meters, operating_hours, contact_phone, manager_name, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_code ORDER BY line_no) AS rn FROM accepted)
WHERE rn = 1
