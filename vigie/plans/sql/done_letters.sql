WITH t AS (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS l FROM records_done),
o AS (SELECT l::JSON AS j FROM t WHERE json_valid(l) AND json_type(l::JSON) = 'OBJECT'),
named AS (SELECT json_extract_string(j, '$.fichier_pdf') AS fichier_pdf FROM o WHERE json_type(j, '$.fichier_pdf') = 'VARCHAR'),
done AS (SELECT fichier_pdf, count(*) AS lines FROM named WHERE fichier_pdf <> '' GROUP BY fichier_pdf)
SELECT * FROM done
