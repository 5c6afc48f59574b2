"""wikiflow: Spark-native analytics over encyclopedia dumps, link graphs and text corpora.

The package turns raw inputs (page XML dumps, infobox export lines, edge lists,
saved PageRank state, ranking files and plain-text corpora) into typed
DataFrames and answers the classic questions about them: infobox census,
template usage, category and cross-language statistics, revision days, page
age, PageRank with rankings, and word co-occurrence.

Layout:

* ``sources``    - readers for line files, dump files and stored tables.
* ``functions``  - column expressions shared by the operators (trimming,
  tokenizing, age buckets, infobox patterns).
* ``plans``      - plan-level building blocks: blocked prefix scans that never
  put a whole key into one task, checked broadcasts, durable materialization.
* ``operators``  - DataFrame -> DataFrame operators, one module per domain.
* ``streaming``  - Structured Streaming versions of the count reports.
* ``jobs``       - end-to-end reports over a folder of tables, as run by the
  command line (``python -m wikiflow.cli``).
"""

__version__ = "0.1.0"
