"""Jobs that prepare text for training language models: tokenization, packing,
near-duplicate search, text extraction, web archives and document classifiers."""
