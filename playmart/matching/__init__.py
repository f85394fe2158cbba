"""Match quality between logged plays and the song catalogue, and fuzzy matching for unmatched plays."""
