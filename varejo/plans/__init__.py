"""Named reports: each function takes a Spark session and a tables folder and
returns a lazy DataFrame.  SQL statements of the same reports, where SQL can
state them, sit beside the functions as constants ending in ``_SQL``."""
