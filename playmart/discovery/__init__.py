"""Relationships between songs, artists and listeners, used for playlists, radio and browsing."""
