"""Writers: files, archives, message topics, logs, HTTP calls and upserted tables."""
