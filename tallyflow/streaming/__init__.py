"""Structured Streaming: jobs over message logs and file folders, replay-safe
sinks, the offset ledger, user state updates, a user-written line-file source
and exactly-once database sinks."""
