"""Structured Streaming jobs that keep warehouse tables current as source files arrive.

Hospital records can arrive months late and must never be dropped, so no job sets a watermark.
"""
