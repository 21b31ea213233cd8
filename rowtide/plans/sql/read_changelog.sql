SELECT topic, "partition", "offset", value, "timestamp" FROM change_messages
