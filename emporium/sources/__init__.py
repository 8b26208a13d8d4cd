"""Input schemas, raw readers and the table store."""
