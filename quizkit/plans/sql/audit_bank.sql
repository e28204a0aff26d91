WITH plain AS (
  SELECT item_id, loaded_at,
    CASE upper(trim(answer)) WHEN '0' THEN 'A' WHEN '1' THEN 'B' WHEN '2' THEN 'C' WHEN '3' THEN 'D'
         WHEN 'A' THEN 'A' WHEN 'B' THEN 'B' WHEN 'C' THEN 'C' WHEN 'D' THEN 'D' ELSE '' END AS key,
    list_transform([article, question, option_a, option_b, option_c, option_d], lambda t: trim(regexp_replace(lower(coalesce(t, '')),
      '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS texts
  FROM question_bank),
marked AS (
  SELECT *, list_filter(texts[3:6], lambda o: o <> '') AS options,
         first_value(item_id) OVER (PARTITION BY texts, key ORDER BY loaded_at, item_id) AS original
  FROM plain)
SELECT item_id, 'invalid_key' AS fault, CAST(NULL AS BIGINT) AS original_item_id FROM marked WHERE key = ''
UNION ALL SELECT item_id, 'blank_article', NULL FROM marked WHERE texts[1] = ''
UNION ALL SELECT item_id, 'blank_question', NULL FROM marked WHERE texts[2] = ''
UNION ALL SELECT item_id, 'blank_option', NULL FROM marked WHERE len(options) < 4
UNION ALL SELECT item_id, 'equal_options', NULL FROM marked WHERE len(list_distinct(options)) < len(options)
UNION ALL SELECT item_id, 'repeated_item', original FROM marked WHERE original <> item_id
