"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads its input tables from ``root`` with their fixed schemas, runs the
operator or report and returns the result DataFrame. Jobs that write keep
their output in a fresh folder under the session's shared storage
(``tendero.session.storage_dir``) unless a warehouse folder is given.
"""
