"""Jobs that prepare text corpora for training language models: counting, scoring, cleaning, deduplicating, packing."""
