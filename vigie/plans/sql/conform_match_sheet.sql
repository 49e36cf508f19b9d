WITH c AS (SELECT trim(regexp_replace(coalesce("DATE", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS date, trim(regexp_replace(coalesce("LOCAUX", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS locaux, trim(regexp_replace(coalesce("VISITEURS", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS visiteurs, trim(regexp_replace(coalesce("DIVISION", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS division, trim(regexp_replace(coalesce("INDEMNITE", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS indemnite, trim(regexp_replace(coalesce("ARBITRES", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS arbitres, trim(regexp_replace(coalesce("POSTE_ARBITRE", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS poste_arbitre, trim(regexp_replace(coalesce("LIEU", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS lieu, trim(regexp_replace(coalesce("KM", ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS km FROM match_sheet)
SELECT date, locaux, visiteurs, division, CASE WHEN regexp_matches(replace(indemnite, ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN regexp_replace(regexp_replace(CAST(TRY_CAST(replace(indemnite, ',', '.') AS DOUBLE) AS DECIMAL(38,10))::VARCHAR, '(\.[0-9]*?)0+$', '\1'), '\.$', '') ELSE '' END AS indemnite, arbitres, poste_arbitre, lieu, CASE WHEN regexp_matches(replace(km, ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN regexp_replace(regexp_replace(CAST(TRY_CAST(replace(km, ',', '.') AS DOUBLE) AS DECIMAL(38,10))::VARCHAR, '(\.[0-9]*?)0+$', '\1'), '\.$', '') ELSE '' END AS km
FROM c WHERE date <> '' OR locaux <> '' OR visiteurs <> ''
