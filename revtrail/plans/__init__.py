"""Query plans over the audit tables, shared across jobs: snapshots, histories and reports."""
