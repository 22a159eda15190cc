-- Typed users: lines passing every type, width and NOT NULL rule; the lowest line_no per user_external_id.
WITH accepted AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(NULLIF(user_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(user_id, '') AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(NULLIF(user_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(user_external_id, '')) END AS user_external_id,
        NULLIF(email, '') AS email,
        NULLIF(first_name, '') AS first_name,
        NULLIF(last_name, '') AS last_name,
        NULLIF(phone, '') AS phone,
        CASE WHEN regexp_full_match(NULLIF(date_of_birth, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(date_of_birth, '') AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(NULLIF(registration_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(registration_date, '') AS DATE) END AS registration_date,
        NULLIF(status, '') AS status,
        CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END AS effective_from,
        CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END AS effective_to,
        CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END AS is_current,
        CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END AS updated_at,
        NULLIF(created_by, '') AS created_by,
        NULLIF(updated_by, '') AS updated_by
    FROM user_service_users
    WHERE NULLIF(user_id, '') IS NOT NULL
      AND (NULLIF(user_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(user_id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(user_id, '') AS BIGINT) END) IS NOT NULL)
      AND NULLIF(user_external_id, '') IS NOT NULL
      AND (NULLIF(user_external_id, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(user_external_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(NULLIF(user_external_id, '')) END) IS NOT NULL)
      AND NULLIF(email, '') IS NOT NULL
      AND (NULLIF(email, '') IS NULL OR length(NULLIF(email, '')) <= 255)
      AND (NULLIF(first_name, '') IS NULL OR length(NULLIF(first_name, '')) <= 255)
      AND (NULLIF(last_name, '') IS NULL OR length(NULLIF(last_name, '')) <= 255)
      AND (NULLIF(phone, '') IS NULL OR length(NULLIF(phone, '')) <= 50)
      AND (NULLIF(date_of_birth, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(date_of_birth, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(date_of_birth, '') AS DATE) END) IS NOT NULL)
      AND (NULLIF(registration_date, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(registration_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(registration_date, '') AS DATE) END) IS NOT NULL)
      AND (NULLIF(status, '') IS NULL OR length(NULLIF(status, '')) <= 50)
      AND (NULLIF(effective_from, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_from, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_from, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(effective_to, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(effective_to, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(effective_to, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(is_current, '') IS NULL OR (CASE WHEN lower(NULLIF(is_current, '')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(NULLIF(is_current, '')) IN ('false','f','no','n','0') THEN FALSE END) IS NOT NULL)
      AND (NULLIF(created_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(created_at, '') AS TIMESTAMP) END) IS NOT NULL)
      AND (NULLIF(updated_at, '') IS NULL OR (CASE WHEN regexp_full_match(NULLIF(updated_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) END) IS NOT NULL)
)
SELECT user_id, user_external_id, email, first_name, last_name, phone, date_of_birth, registration_date, status, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY user_external_id ORDER BY line_no) AS rn FROM accepted)
WHERE rn = 1
