"""Streaming jobs that update stored results as files arrive in a landing folder."""
