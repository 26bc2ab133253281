"""Basketball shot analytics on Apache Spark.

Shots are ingested from a source database through a topic into raw files (bronze), cleaned and
enriched (silver), and aggregated into six analytics tables (gold). A *run* is one attempt to
publish one game; every layer stores and overwrites data by ``(game_id, run_id)``.
"""

__version__ = "0.2.0"
