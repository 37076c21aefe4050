"""adlens: mobile-advertising log analytics as composable Spark DataFrame jobs.

The package turns raw bid logs into a typed event table, reports funnel
measures (requests, bids, wins, impressions, clicks, spend and cost) by
location, channel, device, network, carrier, operating system, app and user,
builds weighted audience profiles from event tags, merges profiles across
linked device identifiers and enriches locations with business areas.

Layout:

* ``adlens.schema``      the 85-column event schema
* ``adlens.functions``   Column expressions (parsing, identifiers, geohash, funnel rules)
* ``adlens.sources``     readers, writers and versioned keyed stores
* ``adlens.operators``   DataFrame -> DataFrame operators
* ``adlens.plans``       named queries over a folder of tables
* ``adlens.streaming``   Structured Streaming versions of the reports and profile store
* ``adlens.jobs``        ``spark-submit`` entry points
* ``adlens.session``     session settings and the shared working folder
"""
