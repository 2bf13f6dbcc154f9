"""Mobile ad attribution and cohort analytics on Spark.

Reads app launch, registration and payment messages, credits each new Android
or iOS device to an ad plan and channel by matching its identifiers against ad
clicks in priority order, keeps device state and per-platform event logs, and
maintains three reports: daily launches/activations/registrations, day-N
retention and cohort revenue.  Every step is a DataFrame transformation, shared
by batch jobs and Structured Streaming micro-batches.
"""

__all__ = ["jobs"]
