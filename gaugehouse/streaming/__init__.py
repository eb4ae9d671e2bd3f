"""Structured Streaming loads that keep warehouse tables current as files arrive."""
