"""Structured Streaming versions of the cleaning, counting and fact jobs.

Every stream reads raw files dropped into a folder, keeps its progress and
state in a checkpoint folder, and writes through ``foreachBatch`` sinks that
replace exactly the output of the batch being written.  A batch that is run
again after a restart therefore replaces its own earlier output instead of
adding to it: no row is lost or doubled.
"""
