SELECT DISTINCT *
FROM (SELECT *, unnest(parents) AS parent FROM distinct_entries)
WHERE parent IS NOT NULL
