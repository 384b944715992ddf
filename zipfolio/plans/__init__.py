"""Table-level jobs.  Each job reads the source tables from a folder (``tables_dir``), composes operators,
and returns a DataFrame; jobs that store data take a store root or create a fresh one under the session's
shared checkpoint folder."""
