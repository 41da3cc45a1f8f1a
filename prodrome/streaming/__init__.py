"""Structured Streaming jobs that incrementally update a table as export files arrive.

Rows can arrive years late, so no job sets a watermark. Each job stores its checkpoint in its output
directory and resumes from it with exactly-once semantics.
"""

from prodrome.streaming.events import append_events
from prodrome.streaming.heart_codes import maintain_monthly_heart_codes
from prodrome.streaming.lab_means import maintain_lab_means
from prodrome.streaming.landing import Landing
from prodrome.streaming.onsets import maintain_onsets
from prodrome.streaming.risks import maintain_risks

__all__ = [
    "Landing",
    "append_events",
    "maintain_lab_means",
    "maintain_monthly_heart_codes",
    "maintain_onsets",
    "maintain_risks",
]
