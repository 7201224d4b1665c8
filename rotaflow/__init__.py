"""rotaflow: volunteer-roster analytics as Spark jobs.

Hand-kept roster sheets arrive as repeated exports. rotaflow turns them into a
clean roster, a person-resolved assignment fact table, validation issues and
nested datasets, and answers statistics, scheduling and planning questions over
many rosters at once, using only DataFrame operations and Structured Streaming.
"""

__version__ = "0.1.0"
