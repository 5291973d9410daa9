"""Operations for preparing text corpora: filters, deduplication, packing, token files."""
