"""Batch jobs over the caption feed and the transcript files, one function per job."""
