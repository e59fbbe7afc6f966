"""End-to-end jobs.

Each job takes a session and a folder of the model's tables and returns the
result as a DataFrame.  Jobs that publish tables write under the session's
shared folder (see :func:`stratus.session.shared_dir`).
"""
