-- The reserved words in lower case.
SELECT word
FROM (SELECT lower(unnest(text_lines)) AS word
      FROM export_config WHERE source_name = 'reserved_words')
WHERE word IS NOT NULL
