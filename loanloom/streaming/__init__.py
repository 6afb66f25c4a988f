"""Structured Streaming jobs that update warehouse tables as data arrives.

No job sets an event-time watermark: loan versions can arrive years late and must still be processed. Long-lived state
is stored in warehouse tables, because the batch operators can split skewed keys and a state store can't.
"""
