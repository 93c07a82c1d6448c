"""Token tables, word forms, part-of-speech tags and named entities for a corpus."""
