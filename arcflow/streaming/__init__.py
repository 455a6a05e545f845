"""Structured Streaming jobs: follower counts, degrees, monthly follows, dump parsing
and the pair table, each resumable from its checkpoint folder."""
