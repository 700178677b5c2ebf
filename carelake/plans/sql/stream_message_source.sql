SELECT msg_offset, msg_partition, topic, msg_key, msg_value, broker_ts FROM messages
