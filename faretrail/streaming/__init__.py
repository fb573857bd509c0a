"""Structured Streaming jobs that keep the layers current as trip files arrive."""
