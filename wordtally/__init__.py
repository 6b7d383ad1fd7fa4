"""wordtally: word counting over files, sockets and partitioned message logs on Spark.

The library is a set of DataFrame -> DataFrame operators shared by batch and
Structured Streaming jobs:

* ``functions``  column expressions: UTF-8 repair, the space tokenizer, line splitting
* ``sources``    readers for text folders, message logs and live streams
* ``operators``  counting, rate-capped batching, the commit ledger, audits, sketches
* ``sinks``      text and per-batch folder writers that are idempotent per batch
* ``streaming``  micro-batch helpers: batch fan-out, state read-back, keyed folds
* ``plans``      the end-to-end jobs built from the pieces above
"""

from wordtally.session import build_session, checkpoint_root, new_run_folder

__all__ = ["build_session", "checkpoint_root", "new_run_folder"]
