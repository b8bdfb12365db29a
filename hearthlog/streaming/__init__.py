"""Structured Streaming jobs that incrementally update output tables as files arrive.

Readings are downloaded weeks after their event time and late data must not be dropped, so a watermark could never evict
state. Any state that grows with the readings is therefore kept in tables rather than in the executors' state store.
"""
