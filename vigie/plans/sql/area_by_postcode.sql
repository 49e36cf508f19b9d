WITH sel0 AS (
  SELECT *, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(arbitre_1_nom, ''))), '[^a-z0-9 ]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n1, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(arbitre_2_nom, ''))), '[^a-z0-9 ]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n2, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(arbitre_3_nom, ''))), '[^a-z0-9 ]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n3, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(arbitre_4_nom, ''))), '[^a-z0-9 ]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n4, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(arbitre_5_nom, ''))), '[^a-z0-9 ]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n5 FROM match_table
),
sel1 AS (
  SELECT *, CASE WHEN (length(n1) > 0 AND contains(n1, 'maelis') AND contains(n1, 'vorandel')) THEN 1 WHEN (length(n2) > 0 AND contains(n2, 'maelis') AND contains(n2, 'vorandel')) THEN 2 WHEN (length(n3) > 0 AND contains(n3, 'maelis') AND contains(n3, 'vorandel')) THEN 3 WHEN (length(n4) > 0 AND contains(n4, 'maelis') AND contains(n4, 'vorandel')) THEN 4 WHEN (length(n5) > 0 AND contains(n5, 'maelis') AND contains(n5, 'vorandel')) THEN 5 END AS role FROM sel0
),
selected AS (
  SELECT numero_rencontre, fichier_pdf, date, heure, competition, groupe_sportif_recevant, groupe_sportif_visiteur,
         adresse_salle, CAST(role AS INTEGER) AS role,
         CASE role WHEN 1 THEN arbitre_1_nom WHEN 2 THEN arbitre_2_nom WHEN 3 THEN arbitre_3_nom WHEN 4 THEN arbitre_4_nom WHEN 5 THEN arbitre_5_nom END AS slot_name,
         CASE role WHEN 1 THEN arbitre_1_indemnite_eur WHEN 2 THEN arbitre_2_indemnite_eur WHEN 3 THEN arbitre_3_indemnite_eur WHEN 4 THEN arbitre_4_indemnite_eur WHEN 5 THEN arbitre_5_indemnite_eur END AS fee_raw,
         CASE role WHEN 1 THEN arbitre_1_km WHEN 2 THEN arbitre_2_km WHEN 3 THEN arbitre_3_km WHEN 4 THEN arbitre_4_km WHEN 5 THEN arbitre_5_km END AS km_raw
  FROM sel1 WHERE role IS NOT NULL
),
v AS (SELECT DISTINCT regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(coalesce(adresse_salle, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '^[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\([^)]*[tT][^)]*\)', '', 'g'), 'Rute ', 'Route '), 'GYMNAZNE', 'GYMNASE'), 'GYMNAZIE', 'GYMNASE'), 'GYMNASSE', 'GYMNASE'), 'VOUQUEUIL-SOUS-BIARD', 'VOUNEUIL-SOUS-BIARD'), 'VOUQUEUIL', 'VOUNEUIL'), 'LOAURENT', 'LAURENT'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '[;,]+$', '') AS address_key FROM selected WHERE trim(regexp_replace(coalesce(adresse_salle, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> ''),
p AS (SELECT address_key, nullif(regexp_extract(address_key, '(^|[^A-Za-z0-9_])([0-9]{5})($|[^A-Za-z0-9_])', 2), '') AS postal_code FROM v WHERE address_key <> ''),
c AS (SELECT *, CASE WHEN postal_code IS NULL THEN NULL WHEN starts_with(postal_code, '20') THEN
                       CASE WHEN CAST(substr(postal_code, 1, 3) AS INTEGER) <= 201 THEN '2A' ELSE '2B' END
                     ELSE substr(postal_code, 1, 2) END AS cand FROM p)
SELECT c.address_key, c.postal_code, d.department_code, d.department_name, d.region_code, d.region_name
FROM c LEFT JOIN departments d ON c.cand = d.department_code
