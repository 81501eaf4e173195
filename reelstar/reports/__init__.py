"""Read-only analyses: the dashboard and reports on movies, users, genres and tags."""
