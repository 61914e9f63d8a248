"""Text and embedding operators for preparing training data at scale:
near-duplicate and substring removal, language identification, quality rules,
secret scans, tokenisation, packing, archives and nearest-neighbour search."""
