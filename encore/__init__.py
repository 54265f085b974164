"""encore: snapshot change detection and subscriber alerting on Spark.

The library turns stored venue timetable pages and raw timetable rows into
typed snapshots, compares consecutive snapshots to find shows that went on
sale or are running low, routes every alert to the chats that follow the
title or the weekday, and maintains bot users and subscriptions in bulk.

Everything is a ``DataFrame -> DataFrame`` function or a ``Column`` builder;
the caller owns the session, the paths and the sinks.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
