"""threadscope: Spark jobs that analyse large archives of discussion-forum comments.

Everything is expressed with the DataFrame API so Catalyst plans the work: activity by
community, day and hour; score totals; authors shared between communities; weekly rhythm
and trends; the effect of scheduled events; data-quality checks; versioned comment state;
and streaming variants that keep the reports current as the archive arrives.
"""

__version__ = "0.1.0"
