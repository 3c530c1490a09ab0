-- Plain, visible remote files whose name and directory fully match the patterns.
SELECT entry_id, host, dir, name FROM remote_listing
WHERE NOT is_dir AND NOT is_link AND name NOT LIKE '.%'
  AND len(list_filter(string_split(dir, '/'), lambda x: x LIKE '.%')) = 0
  AND regexp_full_match(name, '[^.].*') AND regexp_full_match(dir, '/pub/obs/surf(/.*)?')
