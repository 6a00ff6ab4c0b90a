-- Credential-free account export with display name and initial.
SELECT id AS user_id, email, first_name, last_name, phone, role, created_at,
       CASE WHEN coalesce(first_name, '') <> '' AND coalesce(last_name, '') <> '' THEN first_name || ' ' || last_name
            WHEN coalesce(first_name, '') <> '' THEN first_name
            WHEN coalesce(last_name, '') <> '' THEN last_name ELSE '-' END AS display_name,
       upper(left(CASE WHEN coalesce(first_name, '') <> '' THEN first_name ELSE email END, 1)) AS initial
FROM accounts
