"""moderato: content moderation over whole tables and streams on Spark.

Records carry a spam score and a moderation score. Under a per-type policy
(two thresholds) every record is ``approved``, ``unapproved`` (awaiting
review) or ``spam``. Moderators send commands that rewrite the scores;
versioned record types keep a full edit history from which a public Live
version and a newest Stage version are published.

Layout:

* ``moderato.sources``   -- table readers with declared schemas, writers.
* ``moderato.functions`` -- column expressions: states, views, transitions.
* ``moderato.operators`` -- DataFrame -> DataFrame operators.
* ``moderato.plans``     -- ready-made jobs taking ``(spark, root)``.
* ``moderato.streaming`` -- Structured Streaming jobs.
"""

from moderato.policy import DEFAULT_MODERATION_THRESHOLD, DEFAULT_SPAM_THRESHOLD

__all__ = ["DEFAULT_MODERATION_THRESHOLD", "DEFAULT_SPAM_THRESHOLD"]
