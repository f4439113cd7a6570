"""Local vocabularies, their mappings to standard concepts, and the concept graph."""
