"""Message formats for converting typed rows to and from JSON, CSV and Avro payloads."""
