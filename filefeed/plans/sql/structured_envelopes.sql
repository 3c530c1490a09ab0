-- Structured notice per file (keys in code-point order) with the file's bytes as value.
WITH f AS (SELECT DISTINCT file_id, feed, filename, absolute_path, size, content FROM landed_files),
k AS (SELECT *, upper(filename) LIKE '%-CC%' AS corr, string_split(filename, '_') AS tok FROM f),
t AS (SELECT *, coalesce(tok[4], '') AS station, coalesce(tok[5], '') AS t4 FROM k),
o AS (SELECT *, CASE WHEN length(t4) >= 14 THEN substr(t4, 1, 4) || '-' || substr(t4, 5, 2) || '-' || substr(t4, 7, 2)
                     || ' ' || substr(t4, 9, 2) || ':' || substr(t4, 11, 2) || ':' || substr(t4, 13, 2) ELSE '' END AS obs,
             CAST(size // 1024 AS VARCHAR) || '.' || CAST(size % 1024 AS VARCHAR) AS kib FROM t)
SELECT file_id, CASE WHEN corr THEN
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
END AS key, content AS value
FROM o
