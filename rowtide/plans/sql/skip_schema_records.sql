SELECT topic, "partition", "offset", value FROM change_messages
WHERE value IS NULL OR NOT starts_with(value, '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", "name": "ChangeRecord", "fields":')
