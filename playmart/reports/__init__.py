"""Business reports on listening, users, sessions and service health."""
