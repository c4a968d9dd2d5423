SELECT *
FROM download_attempts
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY attempted_at DESC, attempt_id DESC) = 1
