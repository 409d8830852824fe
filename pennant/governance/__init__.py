"""Platform audits covering stored objects, object access, clusters and job runs.

Nothing here reads the system clock. Reports take the log cutoff timestamp as `as_of`.
"""
