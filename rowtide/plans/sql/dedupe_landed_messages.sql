SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, key, "timestamp" FROM change_messages
