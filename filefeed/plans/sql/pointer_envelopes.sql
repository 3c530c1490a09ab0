-- Pointer notice per file: location, extension and size (keys in code-point order).
WITH f AS (SELECT DISTINCT file_id, feed, filename, absolute_path, size FROM landed_files),
k AS (SELECT file_id, upper(filename) LIKE '%-CC%' AS corr, * EXCLUDE (file_id) FROM f)
SELECT file_id, CASE WHEN corr THEN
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
END AS key
FROM k
