"""DataFrame operators: de-duplication, filters, content codecs, archives, chunks, bundles and planning."""
