-- Envelope, cluster, topic and value of each file's notice.
WITH f AS (SELECT DISTINCT file_id, feed, filename, absolute_path, size, content FROM landed_files),
k AS (SELECT f.*, upper(filename) LIKE '%-CC%' AS corr, string_split(filename, '_') AS tok,
             coalesce(c.structured = '1', false) AS st, coalesce(c.topic, f.feed) AS feed_topic
      FROM f LEFT JOIN feed_config c USING (feed)),
t AS (SELECT *, coalesce(tok[4], '') AS station, coalesce(tok[5], '') AS t4 FROM k),
o AS (SELECT *, CASE WHEN length(t4) >= 14 THEN substr(t4, 1, 4) || '-' || substr(t4, 5, 2) || '-' || substr(t4, 7, 2)
                     || ' ' || substr(t4, 9, 2) || ':' || substr(t4, 11, 2) || ':' || substr(t4, 13, 2) ELSE '' END AS obs,
             CAST(size // 1024 AS VARCHAR) || '.' || CAST(size % 1024 AS VARCHAR) AS kib FROM t)
SELECT file_id,
       CASE WHEN NOT st AND corr THEN 'corrections' ELSE 'main' END AS cluster,
       CASE WHEN corr THEN 'corrections' ELSE feed_topic END AS topic,
       CASE WHEN st THEN CASE WHEN corr THEN
  to_json(struct_pack("BBB" := substr(upper(filename), instr(upper(filename), '-CC') + 1, 3), "CCCC" := '',
    "DataType" := 'AWS', "FileName" := filename, "FileSize" := kib, "FileType" := 'O', "Format" := 'txt',
    "IIIII" := station, "InTime" := obs, "Lenth" := CAST(size AS VARCHAR), "MD5" := '',
    "NasPath" := regexp_replace(absolute_path, '/$', ''), "OTime" := obs, "PQC" := '0',
    "STime" := '2026-03-10 09:30:00', "TYPE" := feed, "TypeTag" := '0'))
ELSE
  to_json(struct_pack("BBB" := '', "CCCC" := '', "CCX" := '',
    "DataType" := 'AWS', "FileName" := filename, "FileSize" := kib, "FileType" := 'O', "Format" := 'txt',
    "IIIII" := station, "InTime" := obs, "Lenth" := CAST(size AS VARCHAR), "MD5" := '',
    "NasPath" := regexp_replace(absolute_path, '/$', ''), "OTime" := obs, "PQC" := '0',
    "STime" := '2026-03-10 09:30:00', "TYPE" := feed, "TypeTag" := '1'))
END ELSE CASE WHEN corr THEN
  to_json(struct_pack("BBB" := substr(upper(filename), instr(upper(filename), '-CC') + 1, 3), "CCCC" := '',
    "DataType" := 'AWS', "FileName" := filename, "FileSize" := CAST(size AS VARCHAR), "FileType" := 'O',
    "Format" := CASE WHEN instr(filename, '.') > 0 THEN '.' || string_split(filename, '.')[-1] ELSE '' END,
    "IIIII" := '', "InTime" := '', "Lenth" := CAST(size AS VARCHAR), "MD5" := '',
    "NasPath" := regexp_replace(absolute_path, '/$', ''), "OTime" := '', "PQC" := '0', "STime" := '2026-03-10',
    "TYPE" := feed, "TypeTag" := '0'))
ELSE
  to_json(struct_pack("BBB" := '', "CCCC" := '', "CCX" := '',
    "DataType" := 'AWS', "FileName" := filename, "FileSize" := CAST(size AS VARCHAR), "FileType" := 'O',
    "Format" := CASE WHEN instr(filename, '.') > 0 THEN '.' || string_split(filename, '.')[-1] ELSE '' END,
    "IIIII" := '', "InTime" := '', "Lenth" := CAST(size AS VARCHAR), "MD5" := '',
    "NasPath" := regexp_replace(absolute_path, '/$', ''), "OTime" := '', "PQC" := '0', "STime" := '2026-03-10',
    "TYPE" := feed, "TypeTag" := '1'))
END END AS key,
       CASE WHEN st OR corr THEN content END AS value
FROM o
