"""Column expressions: names, permissions, codecs, destinations, messages and requests."""
