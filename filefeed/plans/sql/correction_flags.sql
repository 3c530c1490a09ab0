-- Correction marker and code per file.
SELECT DISTINCT file_id,
       CASE WHEN upper(filename) LIKE '%-CC%' THEN '0' ELSE '1' END AS type_tag,
       CASE WHEN upper(filename) LIKE '%-CC%' THEN substr(upper(filename), instr(upper(filename), '-CC') + 1, 3)
            ELSE '' END AS bbb
FROM landed_files
