"""Update stored tables incrementally from daily changes, instead of rebuilding them.

Each increment has a batch name and is idempotent: reapplying the same name is a no-op. An interrupted job leaves the
previous state readable, so any failure can be recovered from by rerunning the increment.
"""
