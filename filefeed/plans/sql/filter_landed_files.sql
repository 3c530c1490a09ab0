-- Landed files within size 1..100000, age 0..3 days at 2026-03-10 09:30 UTC, visible name, surf paths.
SELECT DISTINCT file_id, landed_at AT TIME ZONE 'UTC' AS landed_at FROM landed_files
WHERE size BETWEEN 1 AND 100000
  AND (modified_at AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2026-03-07 09:30:00' AND TIMESTAMP '2026-03-10 09:30:00'
  AND regexp_full_match(filename, '[^.].*')
  AND (path = '/' OR regexp_full_match(regexp_replace(path, '/$', ''), 'surf(/.*)?'))
