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
f0 AS (
  SELECT numero_rencontre, date, heure, role, fee_raw, km_raw,
         CASE WHEN trim(regexp_replace(coalesce(competition, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) = '' THEN 'Non renseignee' ELSE trim(regexp_replace(coalesce(competition, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS competition,
         trim(regexp_replace(coalesce(groupe_sportif_recevant, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS home_c, trim(regexp_replace(coalesce(groupe_sportif_visiteur, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS away_c,
         CASE WHEN trim(regexp_replace(coalesce(adresse_salle, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) = '' THEN '-' ELSE trim(regexp_replace(coalesce(adresse_salle, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS venue
  FROM selected
),
f1 AS (
  SELECT *, CASE WHEN home_c <> '' THEN home_c WHEN away_c <> '' THEN away_c ELSE competition END AS host_club,
         CASE WHEN venue = '-' THEN '' ELSE regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(venue, '^[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\([^)]*[tT][^)]*\)', '', 'g'), 'Rute ', 'Route '), 'GYMNAZNE', 'GYMNASE'), 'GYMNAZIE', 'GYMNASE'), 'GYMNASSE', 'GYMNASE'), 'VOUQUEUIL-SOUS-BIARD', 'VOUNEUIL-SOUS-BIARD'), 'VOUQUEUIL', 'VOUNEUIL'), 'LOAURENT', 'LAURENT'), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '[;,]+$', '') END AS address_key,
         TRY_CAST(regexp_extract(coalesce(date, ''), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INTEGER) AS d_,
         TRY_CAST(regexp_extract(coalesce(date, ''), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INTEGER) AS m_,
         TRY_CAST(regexp_extract(coalesce(date, ''), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INTEGER) AS y_,
         trim(coalesce(heure, '')) AS t_,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(coalesce(fee_raw, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), ',', '.'), '€', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(coalesce(fee_raw, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), ',', '.'), '€', '') AS DECIMAL(18,4)) END) AS fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(coalesce(km_raw, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), ',', '.'), '€', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(coalesce(km_raw, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), ',', '.'), '€', '') AS DECIMAL(18,4)) END) AS km
  FROM f0
),
f2 AS (
  SELECT *,
    CASE WHEN regexp_matches(coalesce(date, ''), '^([0-9]+)/([0-9]+)/([0-9]+)$') AND d_ > 0 AND m_ > 0 AND y_ > 0
              AND (CASE WHEN y_ < 100 THEN y_ + 1900 ELSE y_ END) <= 9999 AND m_ <= 120000 AND d_ <= 3660000
         THEN CAST(make_date(CASE WHEN y_ < 100 THEN y_ + 1900 ELSE y_ END, 1, 1) + to_months(m_ - 1) + to_days(d_ - 1) AS DATE) END AS match_date,
    CASE WHEN regexp_matches(t_, '^([0-9]{1,2}):([0-9]{2})$')
              AND CAST(regexp_extract(t_, '^([0-9]{1,2}):', 1) AS INTEGER) <= 23
              AND CAST(regexp_extract(t_, ':([0-9]{2})$', 1) AS INTEGER) <= 59
         THEN CAST(CAST(regexp_extract(t_, '^([0-9]{1,2}):', 1) AS INTEGER) * 60 + CAST(regexp_extract(t_, ':([0-9]{2})$', 1) AS INTEGER) AS INTEGER) END AS time_minutes,
    trim(regexp_replace(regexp_replace(trim(regexp_replace(coalesce(host_club, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+-[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]+$', ''), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+/[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '/', 'g')) AS hg_
  FROM f1
),
facts AS (
  SELECT numero_rencontre, date AS date_raw, match_date, time_minutes, competition,
         CASE WHEN home_c = '' THEN '-' ELSE home_c END AS home, CASE WHEN away_c = '' THEN '-' ELSE away_c END AS away,
         host_club, CASE WHEN hg_ = '' THEN 'Club non renseigne' ELSE hg_ END AS host_group, venue, address_key,
         CASE WHEN address_key = '' THEN '' ELSE trim(regexp_replace(regexp_extract(address_key, '(^|[^A-Za-z0-9_])[0-9]{5}[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([A-Za-z\x{00C0}-\x{017F}'' -]+)\)?$', 2), '[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS city,
         role,
         CASE WHEN match_date IS NULL THEN 'Inconnue'
              ELSE CAST(year(match_date) - CASE WHEN month(match_date) >= 8 THEN 0 ELSE 1 END AS VARCHAR) || '-' ||
                   CAST(year(match_date) - CASE WHEN month(match_date) >= 8 THEN 0 ELSE 1 END + 1 AS VARCHAR) END AS season,
         fee, fee IS NOT NULL AS fee_known, km, km IS NOT NULL AS km_known
  FROM f2
),
k AS (SELECT DISTINCT address_key FROM facts WHERE address_key <> '')
SELECT k.address_key, g.lat, g.lng, (g.lat IS NOT NULL AND g.lng IS NOT NULL) AS geocoded FROM k LEFT JOIN geocodes g USING (address_key)
