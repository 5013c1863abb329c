"""Input logs: declared schemas, batch and stream readers, CSV and Avro."""
