"""Video-game market analytics on Spark.

Reports, scoring, comparable-title analyses, lookups, genre-tree roll-ups,
sketches, hit prediction, validated loads and streaming feed jobs over a
catalogue of games, studios, publishers, engines, genres, listings and
add-ons.  Start with :mod:`ludex.jobs` (read-only jobs),
:mod:`ludex.plans.loads` (jobs that write) and :mod:`ludex.streaming.feeds`.
"""

__version__ = "0.1.0"
