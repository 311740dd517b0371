"""Corpus preparation for language-model training: de-duplication, filtering, mixing and packing of documents."""
