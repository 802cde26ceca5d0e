"""Streaming jobs that update tables as export files arrive.

Data can arrive arbitrarily late, so no job uses a watermark or drops rows. Each job can be stopped
and restarted on the same folder, and produces the same tables regardless of how files are batched.
Lookups against warehouse tables use the snapshot from when the stream started.
"""
