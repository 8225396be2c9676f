"""Readers and writers. Every location is a Hadoop path: a local folder, HDFS or an object store."""
