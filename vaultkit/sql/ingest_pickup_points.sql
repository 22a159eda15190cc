-- Typed pickup_points: lines passing every type, width and NOT NULL rule; the lowest line_no per pickup_point_code.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(pickup_point_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(pickup_point_id, '') AS BIGINT) END AS pickup_point_id,
        NULLIF(pickup_point_code, '') AS pickup_point_code,
        NULLIF(pickup_point_name, '') AS pickup_point_name,
        NULLIF(pickup_point_type, '') AS pickup_point_type,
        NULLIF(country, '') AS country,
        NULLIF(region, '') AS region,
        NULLIF(city, '') AS city,
        NULLIF(street_address, '') AS street_address,
        NULLIF(postal_code, '') AS postal_code,
        CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_active,
        CASE WHEN regexp_full_match(NULLIF(max_capacity_packages, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(max_capacity_packages, '') AS INTEGER) END AS max_capacity_packages,
        NULLIF(operating_hours, '') AS operating_hours,
        NULLIF(contact_phone, '') AS contact_phone,
        NULLIF(partner_name, '') AS partner_name,
        CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END AS effective_from,
        CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END AS effective_to,
        CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_current,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM logistics_service_pickup_points
    WHERE NULLIF(pickup_point_id, '') IS NOT NULL
      AND (NULLIF(pickup_point_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(pickup_point_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(pickup_point_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(pickup_point_code, '') IS NOT NULL
      AND (NULLIF(pickup_point_code, '') IS NULL OR length(NULLIF(pickup_point_code, '')) <= 100)
      AND (NULLIF(pickup_point_name, '') IS NULL OR length(NULLIF(pickup_point_name, '')) <= 255)
      AND (NULLIF(pickup_point_type, '') IS NULL OR length(NULLIF(pickup_point_type, '')) <= 50)
      AND (NULLIF(country, '') IS NULL OR length(NULLIF(country, '')) <= 100)
      AND (NULLIF(region, '') IS NULL OR length(NULLIF(region, '')) <= 100)
      AND (NULLIF(city, '') IS NULL OR length(NULLIF(city, '')) <= 100)
      AND (NULLIF(street_address, '') IS NULL OR length(NULLIF(street_address, '')) <= 255)
      AND (NULLIF(postal_code, '') IS NULL OR length(NULLIF(postal_code, '')) <= 20)
      AND (NULLIF(is_active, '') IS NULL OR (CASE WHEN lower(NULLIF(is_active, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_active, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(max_capacity_packages, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(max_capacity_packages, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(max_capacity_packages, '') AS INTEGER) END) IS NOT NULL)
      AND (NULLIF(operating_hours, '') IS NULL OR length(NULLIF(operating_hours, '')) <= 255)
      AND (NULLIF(contact_phone, '') IS NULL OR length(NULLIF(contact_phone, '')) <= 50)
      AND (NULLIF(partner_name, '') IS NULL OR length(NULLIF(partner_name, '')) <= 255)
      AND (NULLIF(effective_from, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(effective_to, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(is_current, '') IS NULL OR (CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT pickup_point_id, pickup_point_code, pickup_point_name, pickup_point_type, country, region, city, street_address, postal_code, is_active, max_capacity_packages, operating_hours, contact_phone, partner_name, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY pickup_point_code ORDER BY line_no) AS rn FROM accepted)
WHERE rn = 1
