"""End-to-end jobs: backfill, refresh, the alert package and the hourly cycle.

Each job processes all exchanges and days in one batch, so the number of Spark jobs is independent
of the backlog size. Jobs can be safely restarted after any write. If a ``feed`` is provided, a job
fetches its pending days first; otherwise it loads the responses that have already landed.
"""
