WITH t AS (SELECT item_id, title, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS tag_list FROM portfolio_items)
SELECT item_id, title, tag_list FROM t WHERE list_has_any(tag_list, ['Python', 'Spark'])
