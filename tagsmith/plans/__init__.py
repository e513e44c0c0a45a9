"""End-to-end jobs.  Each takes ``(spark, base_dir)``, reads the tables it names
from ``base_dir`` and returns a DataFrame; jobs that write put their files in a
folder under the session's work root (see ``tagsmith.session``)."""
