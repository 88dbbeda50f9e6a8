"""tagsage: find experts in question-and-answer site dumps with Spark.

The library turns raw XML dumps of users, posts and votes into a per-tag
reputation ranking, answers skill searches against it, and maintains a keyed
serving table of exported cells. Every step is a DataFrame transformation so
that Catalyst plans the work and the cluster shares it.

Sub-packages:

* ``sources``   - reading dump lines, XML row parsing with a quarantine, the
  user schema spec, JSON cell lines, and snapshot folders.
* ``functions`` - column expressions (tag splitting, rounding, JSON pairs).
* ``operators`` - DataFrame -> DataFrame steps of the index and the search.
* ``plans``     - whole jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
