SELECT topic, "partition", "offset", value FROM change_messages
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[ \t\r\n]*(null)?[ \t\r\n]*')
