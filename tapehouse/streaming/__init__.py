"""Structured Streaming versions of the incremental jobs. Each writes the same output as its batch counterpart.

State is kept in warehouse tables or in Spark's state store. Watermarks are not used, because deliveries
and revisions can arrive weeks late and must not be dropped.
"""
