"""Training-data operators: token counts, deduplication, filters, scans and packing of documents."""
