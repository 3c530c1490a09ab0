-- Non-empty contents carried by two or more file ids, with their full paths.
WITH f AS (SELECT DISTINCT file_id, content, absolute_path || filename AS p FROM landed_files WHERE size > 0)
SELECT md5(content) AS md5, octet_length(content) AS size, count(DISTINCT file_id) AS files,
       list_sort(list_distinct(list(p))) AS paths
FROM f GROUP BY content HAVING count(DISTINCT file_id) >= 2
