"""commitlake: commit-history analytics on Apache Spark.

Reads the raw text of ``git log --stat`` runs and a CSV roster of people,
turns them into a small warehouse of commits, people, companies and
repositories, and reports contributions per person, company, repository
and year.  Every job is a DataFrame plan; see the README for the layout.
"""

__version__ = "0.1.0"
