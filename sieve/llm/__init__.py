"""Preparing text corpora for language-model training: filters, near-duplicate
removal, mixing, tokenised storage and packing, each as a Spark job."""
