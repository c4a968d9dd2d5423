SELECT severity,
       regexp_replace(message, '[0-9]+', '#', 'g') AS template,
       count(DISTINCT (release_id, logged_at, file_name)) AS n_files,
       count(DISTINCT release_id) AS n_releases,
       count(DISTINCT message) AS n_messages,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at,
       (rank() OVER (PARTITION BY severity ORDER BY n_files DESC))::INT AS rank
FROM log_message_split
GROUP BY severity, template
