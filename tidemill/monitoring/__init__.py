"""Metric rollups, dashboards, alert rules and alert policies over a table of samples.

A *sample* has seven labels, a timestamp ``ts`` and a ``value``; a *series* is one combination of labels. Raw samples
are only sorted within (series, hour) partitions. Operations over a whole series or group run on data pre-aggregated to
one row per tick or window, so their input size scales with the time range rather than the number of samples.
"""
