SELECT topic, "partition", "offset", "timestamp", value FROM wire_events
