"""Column-level building blocks: text decoding, cleaning and lexicon counting."""
