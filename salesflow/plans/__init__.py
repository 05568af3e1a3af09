"""Composed jobs.  Functions named after a report take ``(spark, source_root)``,
read the source tables under that folder and return the report as a DataFrame;
jobs that write put their tables in a fresh folder under the session's shared
folder."""
